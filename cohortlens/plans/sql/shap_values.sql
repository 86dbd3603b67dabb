WITH feature_rows AS (SELECT *, 0 AS variant FROM $build_early_features)
SELECT * EXCLUDE (variant) FROM $shapley_contributions
