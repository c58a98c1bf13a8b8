SELECT DISTINCT url_path FROM flat_logs WHERE dir_trav = 1 AND url_path IS NOT NULL
