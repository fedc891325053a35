, ev AS (
    SELECT run_id, order_timestamp AS t, amount FROM orders_silver
    WHERE amount > 0 AND notifications IN ('Y', 'N') AND order_timestamp IS NOT NULL AND run_id IS NOT NULL
),
per_run AS (SELECT run_id, MAX(t) AS mx FROM ev GROUP BY run_id),
marks AS (
    SELECT r.run_id, MAX(p.mx) OVER (ORDER BY r.run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 2 DAYS AS watermark
    FROM runs r LEFT JOIN per_run p ON r.run_id = p.run_id
),
kept AS (
    SELECT e.* FROM ev e JOIN marks m ON e.run_id = m.run_id
    WHERE m.watermark IS NULL OR date_trunc('day', e.t) + INTERVAL 1 DAY > m.watermark
)
SELECT date_trunc('day', t) AS window_start, date_trunc('day', t) + INTERVAL 1 DAY AS window_end,
       COUNT(*) AS total_orders, SUM(amount) AS total_amount, MAX(amount) AS max_order_amount
FROM kept
GROUP BY date_trunc('day', t)
HAVING date_trunc('day', t) + INTERVAL 1 DAY <= (SELECT MAX(t) FROM ev) - INTERVAL 2 DAYS
