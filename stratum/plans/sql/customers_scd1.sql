SELECT * FROM scd1
