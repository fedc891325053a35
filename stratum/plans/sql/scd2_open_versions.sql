SELECT customer_id, name, country, email, valid_from FROM scd2 WHERE valid_to IS NULL
