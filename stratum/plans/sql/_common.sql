-- Shared views for the reference queries (DuckDB), over the input tables registered by name.
-- runs: refresh schedule in UTC; *_bronze: feed rows with the run that ingests them;
-- *_silver: typed rows after the drop rules; lookup: countries with every edit applied.
WITH runs AS (
    SELECT run_id, timezone('UTC', started_at) AS started_at FROM refresh_runs
),
orders_bronze AS (
    SELECT f.order_id, f.order_timestamp, f.customer_id, f.country_code, f.amount, f.notifications,
           r.started_at AS processing_time, regexp_extract(f.source_file, '[^/]*$') AS source_file,
           r.run_id, timezone('UTC', f.landed_at) AS landed_at, f.source_file AS source_path
    FROM order_feed f ASOF LEFT JOIN runs r ON timezone('UTC', f.landed_at) < r.started_at
),
status_bronze AS (
    SELECT f.order_id, f.status, f.status_timestamp,
           r.started_at AS processing_time, regexp_extract(f.source_file, '[^/]*$') AS source_file,
           r.run_id, timezone('UTC', f.landed_at) AS landed_at, f.source_file AS source_path
    FROM status_feed f ASOF LEFT JOIN runs r ON timezone('UTC', f.landed_at) < r.started_at
),
orders_typed AS (
    SELECT order_id,
           CASE WHEN regexp_matches(trim(order_timestamp),
                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$')
                THEN TRY_CAST(replace(trim(order_timestamp), 'T', ' ') AS TIMESTAMP) END AS order_timestamp,
           customer_id, country_code, amount, notifications, processing_time, source_file, run_id
    FROM orders_bronze
),
orders_silver AS (
    SELECT order_id, order_timestamp, customer_id, country_code, amount, notifications, processing_time,
           source_file, CAST(order_timestamp AS DATE) AS order_date, run_id
    FROM orders_typed WHERE customer_id IS NOT NULL
),
status_typed AS (
    SELECT order_id, status,
           CASE WHEN regexp_matches(trim(status_timestamp),
                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$')
                THEN TRY_CAST(replace(trim(status_timestamp), 'T', ' ') AS TIMESTAMP) END AS status_timestamp,
           processing_time, source_file, run_id
    FROM status_bronze
),
status_silver AS (
    SELECT * FROM status_typed WHERE order_id IS NOT NULL
),
gold_input AS (
    SELECT order_id, order_date, order_timestamp, customer_id, country_code, amount, notifications
    FROM orders_silver WHERE amount > 0 AND notifications IN ('Y', 'N')
),
latest_status AS (
    SELECT order_id, status, status_timestamp, processing_time, source_file FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY status_timestamp DESC NULLS LAST,
               status DESC NULLS LAST, processing_time DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
        FROM status_silver) WHERE rn = 1
),
last_edit AS (
    SELECT country_code, capital FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY country_code ORDER BY updated_at DESC, capital DESC) AS rn
        FROM country_updates) WHERE rn = 1
),
lookup AS (
    SELECT c.country_code, c.country_name, COALESCE(e.capital, c.capital) AS capital
    FROM countries c LEFT JOIN last_edit e ON c.country_code = e.country_code
),
full_info AS (
    SELECT o.order_id, o.order_timestamp, o.order_date, o.customer_id, o.country_code, l.country_name,
           l.capital, o.amount, o.notifications, s.status, s.status_timestamp
    FROM orders_silver o
    LEFT JOIN latest_status s ON o.order_id = s.order_id
    LEFT JOIN lookup l ON o.country_code = l.country_code
),
cdc AS (
    SELECT customer_id, name, country, email, operation, sequence, source_file,
           timezone('UTC', landed_at) AS landed_at
    FROM customer_cdc_feed
),
cdc_collapsed AS (
    SELECT customer_id, sequence, bool_or(COALESCE(operation = 'DELETE', false)) AS is_delete
    FROM cdc WHERE customer_id IS NOT NULL AND sequence IS NOT NULL GROUP BY customer_id, sequence
),
cdc_images AS (
    SELECT customer_id, sequence, name, country, email FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, sequence
               ORDER BY name DESC NULLS LAST, country DESC NULLS LAST, email DESC NULLS LAST) AS rn
        FROM cdc WHERE customer_id IS NOT NULL AND sequence IS NOT NULL) WHERE rn = 1
),
cdc_events AS (
    SELECT c.customer_id, c.sequence, c.is_delete, i.name, i.country, i.email
    FROM cdc_collapsed c JOIN cdc_images i USING (customer_id, sequence)
),
scd1 AS (
    SELECT customer_id, name, country, email FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY sequence DESC) AS rn FROM cdc_events)
    WHERE rn = 1 AND NOT is_delete
),
scd2 AS (
    SELECT customer_id, name, country, email, valid_from, valid_to FROM (
        SELECT customer_id, name, country, email, is_delete, sequence AS valid_from,
               LEAD(sequence) OVER (PARTITION BY customer_id ORDER BY sequence) AS valid_to
        FROM cdc_events) WHERE NOT is_delete
)
