SELECT * FROM synced_status
