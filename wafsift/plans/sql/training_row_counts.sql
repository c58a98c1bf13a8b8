SELECT
    unnest(['attack_logs', 'unique_attack_paths', 'benign_logs', 'unique_benign_logs',
            'merged', 'train', 'test']) AS stage,
    unnest([attacks, attack_paths, benign, benign_paths,
            attacks + benign_paths, attacks + benign_paths - test, test]) AS n_rows
FROM (
    SELECT
        count(*) FILTER (dir_trav = 1) AS attacks,
        count(DISTINCT url_path) FILTER (dir_trav = 1) AS attack_paths,
        count(*) FILTER (dir_trav = 0) AS benign,
        count(DISTINCT [url_path]) FILTER (dir_trav = 0) AS benign_paths,
        (attacks + 2) // 5 + (benign_paths + 2) // 5 AS test
    FROM flat_logs
)
