SELECT * FROM typed_logs
