WITH listed AS (
    SELECT DISTINCT column_no, source_column, category,
           source_column || '_' || coalesce(category, 'nan') AS feature
    FROM $category_cells
    WHERE code_presentation < (SELECT max(code_presentation) FROM student_info)
    UNION ALL
    SELECT column_no, name, NULL, name FROM (
        SELECT unnest(range(6, 18)) AS column_no,
               unnest(['num_of_prev_attempts', 'studied_credits', 'early_clicks',
                       'early_active_days', 'early_unique_resources', 'days_since_last_login',
                       'vle_diversity', 'early_mean_score', 'early_n_assessments',
                       'early_late_count', 'early_submissions', 'early_submit_mean_score']) AS name)
)
SELECT row_number() OVER (ORDER BY column_no, category NULLS LAST)::INT - 1 AS feature_index,
       feature, source_column, category
FROM listed
