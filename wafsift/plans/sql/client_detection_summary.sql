WITH traffic AS (
    SELECT client_ip, is_vps, count(*) AS n_requests, count(*) FILTER (rule_hit = 1) AS rule_hits,
           count(*) FILTER (prediction = 1) AS forest_hits
    FROM owned_logs JOIN forest_scores USING (log_id) WHERE client_ip <> '' GROUP BY ALL
), combined AS (
    SELECT client_ip, n_requests, rule_hits, forest_hits,
           count(*) FILTER (is_anomaly) AS anomalous_windows,
           max(anomaly_score) AS max_anomaly_score, is_vps
    FROM traffic LEFT JOIN anomaly_scores USING (client_ip) GROUP BY ALL
)
SELECT *, (rule_hits > 0 OR forest_hits > 0)::INT + (anomalous_windows > 0)::INT + is_vps::INT
          AS n_detectors
FROM combined
