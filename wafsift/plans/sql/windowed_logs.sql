-- The logs that count in behaviour windows, once for each of their hosts.
SELECT * FROM logs_by_host WHERE ts IS NOT NULL AND client_ip IS NOT NULL
