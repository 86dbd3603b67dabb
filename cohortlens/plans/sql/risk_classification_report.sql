WITH class_counts AS (
    SELECT model_name AS series, label,
           count(*) FILTER (at_risk = code AND predicted_at_risk = code) AS n_correct,
           count(*) FILTER (predicted_at_risk = code) AS n_predicted,
           count(*) FILTER (at_risk = code) AS support
    FROM (SELECT *, unnest(['not_at_risk', 'at_risk']) AS label, unnest([0, 1]) AS code
          FROM $model_scores)
    GROUP BY ALL
)
SELECT * EXCLUDE (row_type) RENAME (series AS model_name) FROM $class_measures
