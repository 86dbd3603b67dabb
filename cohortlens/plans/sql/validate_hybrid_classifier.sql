WITH judged AS MATERIALIZED (
    SELECT unnest(['all', classification_method]) AS series, true_label, predicted_category
    FROM $classify_feedback_hybrid WHERE true_label IS NOT NULL
),
class_counts AS (
    SELECT series, label,
           count(*) FILTER (true_label = label AND predicted_category = label) AS n_correct,
           count(*) FILTER (predicted_category = label) AS n_predicted,
           count(*) FILTER (true_label = label) AS support
    FROM (SELECT DISTINCT series, unnest([true_label, predicted_category]) AS label FROM judged)
    JOIN judged USING (series)
    GROUP BY series, label
),
accuracies AS (
    SELECT series, avg((true_label = predicted_category)::INT) AS accuracy
    FROM judged GROUP BY series
)
SELECT series AS scope, row_type, label, precision, recall, f1, support, accuracy
FROM $class_measures JOIN accuracies USING (series)
