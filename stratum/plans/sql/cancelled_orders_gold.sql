SELECT * FROM full_info WHERE status = 'CANCELLED'
