WITH cells AS (
    SELECT code_module, code_presentation, id_student,
           unnest(['num_of_prev_attempts', 'studied_credits', 'mean_score', 'n_assessments',
                   'late_submission_count', 'total_clicks', 'active_days', 'at_risk']) AS name,
           unnest([num_of_prev_attempts, studied_credits, mean_score, n_assessments,
                   late_submission_count, total_clicks, active_days, at_risk]) AS v
    FROM $build_term_table
)
SELECT a.name AS column_a, b.name AS column_b, count(a.v + b.v) AS n_pairs,
       nullif(corr(a.v, b.v), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b USING (code_module, code_presentation, id_student)
GROUP BY ALL
