, cdc_runs AS (
    SELECT c.customer_id, c.sequence, c.operation, r.run_id
    FROM (SELECT * FROM cdc WHERE customer_id IS NOT NULL AND sequence IS NOT NULL) c
    ASOF LEFT JOIN runs r ON c.landed_at < r.started_at
),
cdc_pairs AS (
    SELECT customer_id, sequence, MIN(run_id) AS first_run,
           MIN(run_id) FILTER (WHERE operation = 'DELETE') AS del_run
    FROM cdc_runs GROUP BY customer_id, sequence
),
cdc_grid AS (
    SELECT r.run_id AS k, p.* FROM runs r JOIN cdc_pairs p ON p.first_run <= r.run_id
),
live_by_run AS (
    SELECT k, COUNT(*) FILTER (WHERE d > k) AS live_customers FROM (
        SELECT k, customer_id, arg_max(COALESCE(del_run, 2147483647), sequence) AS d
        FROM cdc_grid GROUP BY k, customer_id)
    GROUP BY k
),
versions_by_run AS (
    SELECT k, COUNT(*) FILTER (WHERE del_run IS NULL OR del_run > k) AS versions FROM cdc_grid GROUP BY k
)
