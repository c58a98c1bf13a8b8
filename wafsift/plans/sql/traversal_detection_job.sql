SELECT * FROM stream_traversal_detection
WHERE ts BETWEEN TIMESTAMP '2025-06-11' AND TIMESTAMP '2025-06-11 09:59:59.999999'
