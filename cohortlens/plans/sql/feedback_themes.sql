SELECT course_id AS code_module, week, predicted_category, count(*) AS n_feedback
FROM $classify_feedback
WHERE course_id IS NOT NULL AND week IS NOT NULL
GROUP BY ALL
