WITH numbers AS (
    SELECT code_module, code_presentation, id_student, num_of_prev_attempts, studied_credits,
           early_clicks, early_active_days, early_unique_resources, days_since_last_login,
           vle_diversity, early_mean_score, early_n_assessments, early_late_count,
           early_submissions, early_submit_mean_score,
           code_presentation < (SELECT max(code_presentation) FROM student_info) AS fits
    FROM $build_early_features
)
SELECT code_module, code_presentation, id_student,
       coalesce(COLUMNS('^(num|studied|early|days|vle)_')::DOUBLE,
                median(COLUMNS('^(num|studied|early|days|vle)_')::DOUBLE) FILTER (fits) OVER ())
FROM numbers
