SELECT * FROM full_info
