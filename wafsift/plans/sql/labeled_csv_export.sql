SELECT log_id, ts, url_path, dir_trav FROM traversal_training_set
