-- Every log as flat columns, with the values that follow from the row alone.
SELECT
    log_id, ts, ingested_at, ts::DATE AS log_date,
    time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
    client.ip AS client_ip, client.geo.country_iso_code AS country,
    host.name AS host_names, host.name[1] AS host_name, url.path AS url_path,
    http.request.method AS method, http.request.referrer AS referrer,
    http.request.bytes AS request_bytes, http.response.bytes AS response_bytes,
    http.response.status_code AS status_code, user_agent.original AS agent,
    waf.log_type AS log_type, waf.response_timetaken AS response_timetaken,
    waf.server_time AS server_time,
    CASE WHEN waf.log_type = 'TR' THEN 0
         WHEN waf.log_type = 'WF' AND waf.attack_description = 'DIRECTORY_TRAVERSAL_BEYOND_ROOT'
         THEN 1 END AS dir_trav,
    coalesce(regexp_matches(
        url.path, '(%2e%2e|\.\.)(%2f|/|%5c|\\)|(%252e%252e|\.\.)%255c', 'i'), false)::INT AS rule_hit,
    nullif(regexp_extract(http.request.referrer, 'cid=([^&]+)', 1), '') AS user_id
FROM waf_logs
