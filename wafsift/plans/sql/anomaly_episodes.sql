SELECT
    client_ip, host_name, min(window_start) AS episode_start,
    max(window_start) + INTERVAL 5 MINUTE AS episode_end, count(*) AS n_windows,
    sum(total_requests)::BIGINT AS total_requests, max(anomaly_score) AS max_anomaly_score
FROM (
    SELECT *, window_start - INTERVAL 5 MINUTE
              * row_number() OVER (PARTITION BY client_ip, host_name ORDER BY window_start) AS run
    FROM scored_windows WHERE is_anomaly
) GROUP BY client_ip, host_name, run
