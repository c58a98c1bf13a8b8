SELECT
    log_date, metric, count(*) AS n_windows, count(*) FILTER (value < low) AS n_below,
    count(*) FILTER (value > high) AS n_above, avg(scaled) AS mean_scaled, max(scaled) AS max_scaled
FROM (
    SELECT log_date, unnest(metric_names) AS metric, unnest(metrics) AS value, unnest(x) AS scaled,
           unnest(feature_min) AS low, unnest(feature_max) AS high
    FROM scored_windows
) GROUP BY ALL
