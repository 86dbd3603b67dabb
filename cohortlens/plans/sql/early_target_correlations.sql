SELECT measure AS feature, count(v) AS n_pairs, nullif(corr(v, at_risk), 'NaN') AS correlation,
       row_number() OVER (ORDER BY correlation NULLS LAST, measure)::INT AS feature_rank
FROM $measure_values
WHERE measure NOT IN ('mean_score', 'late_submission_count', 'total_clicks', 'active_days')
GROUP BY measure
