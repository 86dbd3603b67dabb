SELECT * FROM (SELECT * EXCLUDE (range_high) FROM $baseline_values)
PIVOT (max(v) FOR feature IN (
    early_clicks, early_active_days, early_unique_resources, vle_diversity, early_submissions,
    early_n_assessments, early_mean_score, early_submit_mean_score, days_since_last_login))
