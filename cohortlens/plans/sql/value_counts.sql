WITH cells(column_name, column_value) AS (
    SELECT unnest(['final_result', 'at_risk']), unnest([final_result, at_risk::VARCHAR])
    FROM $labelled_enrollments
    UNION ALL
    SELECT unnest(['true_label', 'predicted_category']), unnest([true_label, predicted_category])
    FROM $classify_feedback
)
SELECT column_name, column_value, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, column_value)::INT AS value_rank
FROM cells
WHERE column_value IS NOT NULL
GROUP BY column_name, column_value
