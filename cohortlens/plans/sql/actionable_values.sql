SELECT code_module, code_presentation, id_student,
       unnest(['early_clicks', 'early_active_days', 'early_unique_resources', 'vle_diversity',
               'early_submissions', 'early_n_assessments', 'early_mean_score',
               'early_submit_mean_score', 'days_since_last_login']) AS feature,
       unnest([early_clicks, early_active_days, early_unique_resources, vle_diversity,
               early_submissions, early_n_assessments, early_mean_score,
               early_submit_mean_score, days_since_last_login]) AS v
FROM $build_early_features
