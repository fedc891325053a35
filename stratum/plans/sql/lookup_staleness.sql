SELECT * FROM (
    SELECT 'STREAMING_TABLE' AS dataset, o.order_id,
           CASE WHEN c.country_code IS NOT NULL THEN COALESCE(e.capital, c.capital) END AS capital
    FROM orders_silver o
    LEFT JOIN countries c ON o.country_code = c.country_code
    LEFT JOIN (
        SELECT run_id, country_code, capital FROM (
            SELECT r.run_id, u.country_code, u.capital,
                   ROW_NUMBER() OVER (PARTITION BY r.run_id, u.country_code
                                      ORDER BY u.updated_at DESC, u.capital DESC) AS rn
            FROM runs r JOIN country_updates u ON timezone('UTC', u.updated_at) <= r.started_at)
        WHERE rn = 1) e ON o.run_id = e.run_id AND o.country_code = e.country_code
    WHERE o.country_code IN (SELECT country_code FROM country_updates)
    UNION ALL
    SELECT 'MATERIALIZED_VIEW', order_id, capital FROM full_info
    WHERE country_code IN (SELECT country_code FROM country_updates))
ORDER BY order_id, dataset
