, ev AS (
    SELECT 'orders' AS stream, run_id, order_timestamp AS t FROM orders_silver
    UNION ALL
    SELECT 'status', run_id, status_timestamp FROM status_silver
),
per_run AS (
    SELECT run_id, MAX(t) FILTER (WHERE stream = 'orders') AS mo, MAX(t) FILTER (WHERE stream = 'status') AS ms
    FROM ev GROUP BY run_id
),
marks AS (
    SELECT r.run_id, MAX(p.mo) OVER w AS mo, MAX(p.ms) OVER w AS ms
    FROM runs r LEFT JOIN per_run p ON r.run_id = p.run_id
    WINDOW w AS (ORDER BY r.run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
wm AS (
    SELECT run_id, CASE WHEN mo IS NOT NULL AND ms IS NOT NULL THEN least(mo, ms) - INTERVAL 2 DAYS END AS watermark
    FROM marks
)
SELECT e.run_id, e.stream, COUNT(*) AS rows, COUNT(*) FILTER (WHERE e.t < w.watermark) AS late_rows, w.watermark
FROM ev e JOIN wm w ON e.run_id = w.run_id
GROUP BY e.run_id, e.stream, w.watermark
