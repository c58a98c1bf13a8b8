-- Every log once for each distinct host name that it lists.
SELECT * REPLACE (unnest(list_distinct(host_names)) AS host_name) FROM flat_logs
