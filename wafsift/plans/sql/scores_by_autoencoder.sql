-- Windows passed through every stored autoencoder: those of the history, the run and the stream.
WITH scaled AS (
    SELECT w.*, m.*,
        [distinct_urls, methods_variety, unique_user_agents, bytes_avg_request, bytes_avg_response,
         avg_response_time, avg_server_time, error_ratio, total_requests]::DOUBLE[] AS metrics,
        [(value - feature_min[i]) / coalesce(nullif(feature_max[i] - feature_min[i], 0), 1)
         FOR value, i IN metrics] AS x
    FROM (
        SELECT 'history' AS origin, * EXCLUDE (n_links) FROM active_site_windows
        UNION ALL SELECT 'run', * FROM detection_windows
        UNION ALL SELECT 'stream', * FROM stream_closed_windows
    ) w, autoencoder_models m
), layer_1 AS (
    SELECT *, [greatest(b1[j] + list_dot_product(w, x), 0) FOR w, j IN w1] AS h1 FROM scaled
), layer_2 AS (
    SELECT *, [greatest(b2[j] + list_dot_product(w, h1), 0) FOR w, j IN w2] AS h2 FROM layer_1
), layer_3 AS (
    SELECT *, [greatest(b3[j] + list_dot_product(w, h2), 0) FOR w, j IN w3] AS h3 FROM layer_2
), layer_4 AS (
    SELECT *, [b4[j] + list_dot_product(w, h3) FOR w, j IN w4] AS output FROM layer_3
)
SELECT
    * EXCLUDE (w1, w2, w3, w4, b1, b2, b3, b4, h1, h2, h3),
    ['distinct_urls', 'methods_variety', 'unique_user_agents', 'bytes_avg_request',
     'bytes_avg_response', 'avg_response_time', 'avg_server_time', 'error_ratio', 'total_requests']
        AS metric_names,
    list_avg([(value - output[i]) ** 2 FOR value, i IN x]) AS anomaly_score,
    anomaly_score > threshold AS is_anomaly,
    model_version = (SELECT max(model_version) FROM autoencoder_models) AS is_newest
FROM layer_4
