SELECT
    client_ip, host_name, window_start,
    count(DISTINCT url_path) AS distinct_urls, count(DISTINCT method) AS methods_variety,
    count(DISTINCT agent) AS unique_user_agents,
    coalesce(avg(request_bytes), 0) AS bytes_avg_request,
    coalesce(avg(response_bytes), 0) AS bytes_avg_response,
    coalesce(avg(response_timetaken), 0) AS avg_response_time,
    coalesce(avg(server_time), 0) AS avg_server_time,
    count(*) FILTER (status_code >= 400) / count(*) AS error_ratio, count(*) AS total_requests
FROM windowed_logs GROUP BY ALL
