WITH cutoffs(window_day) AS (VALUES (7), (14), (21)),
due AS (
    SELECT code_module, code_presentation, id_student, window_day,
           avg(score) AS mean_due, count(score) AS n_due, sum(late)::BIGINT AS n_late
    FROM $submissions_with_due_dates JOIN cutoffs ON due_day <= window_day GROUP BY ALL
),
sent AS (
    SELECT code_module, code_presentation, id_student, window_day,
           avg(score) AS mean_sent, count(score) AS n_sent
    FROM $submissions_with_due_dates JOIN cutoffs ON date_submitted <= window_day GROUP BY ALL
),
marks AS (
    SELECT * FROM due LEFT JOIN sent USING (code_module, code_presentation, id_student, window_day)
)
SELECT code_module, code_presentation, id_student, window_day, at_risk,
       coalesce(early_clicks, 0) AS early_clicks,
       coalesce(early_active_days, 0) AS early_active_days,
       early_first_activity,
       early_last_activity,
       coalesce(early_unique_resources, 0) AS early_unique_resources,
       coalesce(days_since_last_login, 0) AS days_since_last_login,
       coalesce(vle_diversity, 0) AS vle_diversity,
       mean_due AS early_mean_score,
       coalesce(n_due, 0) AS early_n_assessments,
       coalesce(n_late, 0) AS early_late_count,
       coalesce(n_sent, 0) AS early_submissions,
       mean_sent AS early_submit_mean_score
FROM (SELECT *, unnest([7, 14, 21]) AS window_day FROM $labelled_enrollments)
LEFT JOIN $weekly_click_features USING (code_module, code_presentation, id_student, window_day)
LEFT JOIN marks USING (code_module, code_presentation, id_student, window_day)
