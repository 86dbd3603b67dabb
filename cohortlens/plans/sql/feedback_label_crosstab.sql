WITH judged AS (SELECT * FROM $classify_feedback WHERE true_label IS NOT NULL),
cells AS (
    SELECT row_name,
           unnest((SELECT list(DISTINCT predicted_category) || ['All'] FROM judged)) AS column_name
    FROM (SELECT DISTINCT unnest([true_label, 'All']) AS row_name FROM judged)
)
SELECT row_name AS true_label, column_name AS predicted_category,
       (SELECT count(*) FROM judged AS j
        WHERE row_name IN (j.true_label, 'All') AND column_name IN (j.predicted_category, 'All')) AS n
FROM cells
