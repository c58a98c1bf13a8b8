SELECT delivery_id, log_id, ts, url_path, country, host_name, client_ip FROM parsed_deliveries
WHERE reason IS NULL OR reason IN ('no_timestamp', 'bad_timestamp')
