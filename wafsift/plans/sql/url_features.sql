SELECT
    log_id,
    length(path)::INT AS url_length,
    len(string_split(path, '.'))::INT - 1 AS num_dots,
    len(string_split(path, '/'))::INT - 1 AS num_slashes,
    len(regexp_extract_all(path, '(?i)\.\./|%2e|%2f'))::INT AS num_traversals,
    ends_with(path, '/')::INT AS ends_with_slash
FROM (SELECT log_id, coalesce(url.path, '') AS path FROM waf_logs)
