SELECT *, (scaled_value - reconstructed_value) ** 2 AS squared_error
FROM (
    SELECT client_ip, host_name, window_start, unnest(metric_names) AS metric,
           unnest(x) AS scaled_value, unnest(output) AS reconstructed_value
    FROM scored_windows
)
