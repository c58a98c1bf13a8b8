-- Every log's URL features as one list.
SELECT log_id, [url_length, num_dots, num_slashes, num_traversals, ends_with_slash] AS vector
FROM url_features
