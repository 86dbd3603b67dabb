-- Whole-term and early measures in long form, nulls included.
SELECT at_risk,
       unnest(['mean_score', 'late_submission_count', 'total_clicks', 'active_days']) AS measure,
       unnest([mean_score, late_submission_count, total_clicks, active_days]) AS v
FROM $build_term_table
UNION ALL
SELECT at_risk,
       unnest(['early_clicks', 'early_active_days', 'vle_diversity', 'early_mean_score',
               'early_submissions', 'days_since_last_login']),
       unnest([early_clicks, early_active_days, vle_diversity, early_mean_score,
               early_submissions, days_since_last_login])
FROM $build_early_features
