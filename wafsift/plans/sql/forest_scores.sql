SELECT * FROM scores_by_forest WHERE model_version = (SELECT max(model_version) FROM forest_trees)
