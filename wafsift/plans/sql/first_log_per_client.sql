SELECT client_ip, log_id, ts, host_name, country, referrer FROM flat_logs WHERE client_ip <> ''
QUALIFY row_number() OVER (PARTITION BY client_ip ORDER BY ts NULLS LAST, log_id) = 1
