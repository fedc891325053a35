, as_of AS (
    SELECT started_at AS t FROM runs
    WHERE run_id >= (SELECT (MIN(run_id) + MAX(run_id)) // 2 FROM runs) ORDER BY run_id LIMIT 1
),
ev AS (
    SELECT * FROM cdc
    WHERE customer_id IS NOT NULL AND sequence IS NOT NULL AND landed_at < (SELECT t FROM as_of)
),
pairs AS (
    SELECT customer_id, sequence, bool_or(COALESCE(operation = 'DELETE', false)) AS is_delete
    FROM ev GROUP BY customer_id, sequence
),
images AS (
    SELECT customer_id, sequence, name, country, email FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, sequence
               ORDER BY name DESC NULLS LAST, country DESC NULLS LAST, email DESC NULLS LAST) AS rn
        FROM ev) WHERE rn = 1
),
ranked AS (
    SELECT p.customer_id, p.is_delete, i.name, i.country, i.email,
           ROW_NUMBER() OVER (PARTITION BY p.customer_id ORDER BY p.sequence DESC) AS rn
    FROM pairs p JOIN images i ON p.customer_id = i.customer_id AND p.sequence = i.sequence
)
SELECT customer_id, name, country, email FROM ranked WHERE rn = 1 AND NOT is_delete
