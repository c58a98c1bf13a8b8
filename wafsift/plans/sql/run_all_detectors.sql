SELECT 'traversal' AS detector, '20250612_1145' AS run_label, count(*) AS n_rows,
       count(*) FILTER (dir_trav_prediction = 1) AS n_flagged
FROM traversal_detection_job
UNION ALL
SELECT 'recon', '20250612_1145', count(*), count(*) FILTER (is_anomaly) FROM recon_detection_job
UNION ALL
SELECT 'vps', '20250612_1145', count(*), count(*) FILTER (is_vps) FROM vps_detection_job
