SELECT
    ingest_date, field, count(*) AS n_logs, count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (value = '') AS n_empty, count(*) FILTER (value <> '') / count(*) AS filled_share
FROM (
    SELECT
        ingested_at::DATE AS ingest_date,
        unnest(['ts', 'client.ip', 'client.geo.country_iso_code', 'host.name', 'url.path',
                'http.request.method', 'http.request.bytes', 'http.request.referrer',
                'http.response.status_code', 'http.response.bytes', 'user_agent.original',
                'waf.log_type', 'waf.response_timetaken', 'waf.server_time']) AS field,
        unnest([ts::VARCHAR, client_ip, country,
                if(host_names IS NULL, NULL, coalesce(array_to_string(host_names, ''), '')),
                url_path, method, request_bytes::VARCHAR, referrer, status_code::VARCHAR,
                response_bytes::VARCHAR, agent, log_type, response_timetaken::VARCHAR,
                server_time::VARCHAR]) AS value
    FROM flat_logs
) GROUP BY ALL
