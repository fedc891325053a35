SELECT * FROM (VALUES
    ('orders', 'amount', 'double'), ('orders', 'country_code', 'string'), ('orders', 'customer_id', 'bigint'),
    ('orders', 'notifications', 'string'), ('orders', 'order_id', 'bigint'), ('orders', 'order_timestamp', 'string'),
    ('status', 'order_id', 'bigint'), ('status', 'status', 'string'), ('status', 'status_timestamp', 'string'),
    ('customers', 'country', 'string'), ('customers', 'customer_id', 'bigint'), ('customers', 'email', 'string'),
    ('customers', 'name', 'string'), ('customers', 'operation', 'string'), ('customers', 'sequence', 'bigint')
) AS t(feed, field, type)
