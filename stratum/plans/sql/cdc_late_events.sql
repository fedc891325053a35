SELECT e.customer_id, e.sequence, e.operation, e.landed_at, m.newer_sequence
FROM cdc e
JOIN LATERAL (SELECT MAX(x.sequence) AS newer_sequence FROM cdc x
              WHERE x.customer_id = e.customer_id AND x.sequence IS NOT NULL AND x.landed_at < e.landed_at) m ON TRUE
WHERE e.customer_id IS NOT NULL AND e.sequence IS NOT NULL AND m.newer_sequence > e.sequence
