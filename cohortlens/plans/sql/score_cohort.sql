SELECT * EXCLUDE (model_name) FROM $model_scores WHERE model_name = 'deployed'
