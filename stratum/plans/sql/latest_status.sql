SELECT * FROM latest_status
