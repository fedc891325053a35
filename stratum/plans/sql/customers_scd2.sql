SELECT * FROM scd2
