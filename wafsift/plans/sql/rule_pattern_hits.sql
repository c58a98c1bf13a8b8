WITH patterns (pattern_no, pattern) AS (
    VALUES (1, '%2e%2e%2f'), (2, '%2e%2e/'), (3, '../'), (4, '..%2f'), (5, '%2e%2e%5c'),
           (6, '..\'), (7, '%2e%2e\'), (8, '..%5c'), (9, '%252e%252e%255c'), (10, '..%255c')
), hits AS (
    SELECT *, count(*) OVER (PARTITION BY log_id) AS patterns_hit
    FROM patterns LEFT JOIN flat_logs ON contains(lower(url_path), pattern)
)
SELECT
    pattern_no, pattern, count(log_id) AS n_logs, count(log_id) FILTER (patterns_hit = 1) AS n_only,
    count(DISTINCT url_path) AS n_paths, count(*) FILTER (dir_trav = 1) AS n_attacks
FROM hits GROUP BY ALL
