, lines AS (
    SELECT *, ROW_NUMBER() OVER () AS line FROM order_feed WHERE customer_id IS NOT NULL
),
known AS (
    SELECT l.line, c.sequence, c.name, c.country, c.email, COALESCE(c.operation = 'DELETE', false) AS is_delete,
           ROW_NUMBER() OVER (PARTITION BY l.line ORDER BY c.sequence DESC, COALESCE(c.operation = 'DELETE', false) DESC,
                              c.name DESC NULLS LAST, c.country DESC NULLS LAST, c.email DESC NULLS LAST) AS rn
    FROM lines l JOIN customer_cdc_feed c
      ON l.customer_id = c.customer_id AND c.landed_at < l.landed_at AND c.sequence IS NOT NULL
)
SELECT l.order_id,
       CASE WHEN regexp_matches(trim(l.order_timestamp),
                 '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$')
            THEN TRY_CAST(replace(trim(l.order_timestamp), 'T', ' ') AS TIMESTAMP) END AS order_timestamp,
       timezone('UTC', l.landed_at) AS landed_at, l.customer_id, l.country_code, l.amount,
       k.name AS customer_name, k.country AS customer_country, k.email AS customer_email, k.sequence AS customer_sequence
FROM lines l LEFT JOIN known k ON l.line = k.line AND k.rn = 1 AND NOT k.is_delete
