SELECT * FROM lookup
