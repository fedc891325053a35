SELECT customer_id, COUNT(*) AS versions,
       COUNT(*) FILTER (WHERE nxt_from IS NOT NULL AND country IS DISTINCT FROM nxt_country) AS moves,
       MAX(CASE WHEN valid_to IS NULL THEN country END) AS current_country
FROM (SELECT *, LEAD(valid_from) OVER w AS nxt_from, LEAD(country) OVER w AS nxt_country
      FROM scd2 WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
GROUP BY customer_id
