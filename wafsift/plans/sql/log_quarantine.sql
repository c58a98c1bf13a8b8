SELECT delivery_id, log_id, received_at, reason, body FROM parsed_deliveries WHERE reason IS NOT NULL
