-- Reads the caller's class_counts(series, label, n_correct, n_predicted, support).
WITH classes AS (
    SELECT series, 'class' AS row_type, label,
           coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision,
           coalesce(n_correct / nullif(support, 0), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           support
    FROM class_counts
)
SELECT * FROM classes
UNION ALL
SELECT series, 'average', 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY series
UNION ALL
SELECT series, 'average', 'weighted avg', weighted_avg(precision, support),
       weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY series
