SELECT * FROM full_info WHERE status = 'DELIVERED'
