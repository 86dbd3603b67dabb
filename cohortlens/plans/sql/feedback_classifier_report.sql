WITH judged AS (SELECT * FROM $classify_feedback WHERE true_label IS NOT NULL),
class_counts AS (
    SELECT 0 AS series, label,
           (SELECT count(*) FROM judged WHERE true_label = label AND predicted_category = label)
               AS n_correct,
           (SELECT count(*) FROM judged WHERE predicted_category = label) AS n_predicted,
           (SELECT count(*) FROM judged WHERE true_label = label) AS support
    FROM (SELECT DISTINCT unnest([true_label, predicted_category]) AS label FROM judged)
)
SELECT * EXCLUDE (series),
       (SELECT avg((true_label = predicted_category)::INT) FROM judged) AS accuracy
FROM $class_measures
