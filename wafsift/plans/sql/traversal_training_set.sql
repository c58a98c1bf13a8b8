SELECT log_id, ts, url_path, dir_trav, f.* EXCLUDE (log_id)
FROM flat_logs JOIN url_features f USING (log_id)
WHERE dir_trav IS NOT NULL
QUALIFY dir_trav = 1
     OR row_number() OVER (PARTITION BY dir_trav, url_path ORDER BY ts NULLS LAST, log_id) = 1
