WITH known AS (
    SELECT code_module, code_presentation, id_student,
           avg(score) FILTER (due_day <= 21) AS mean_due,
           count(score) FILTER (due_day <= 21) AS n_due,
           count(*) FILTER (due_day <= 21 AND late = 1) AS n_late,
           count(score) AS n_sent,
           avg(score) AS mean_sent
    FROM $submissions_with_due_dates WHERE date_submitted <= 21 GROUP BY ALL
)
SELECT code_module, code_presentation, id_student, at_risk, early_clicks, early_active_days,
       early_first_activity, early_last_activity, early_unique_resources,
       CASE WHEN early_clicks = 0 THEN 21 ELSE days_since_last_login END AS days_since_last_login,
       vle_diversity,
       mean_due AS early_mean_score,
       coalesce(n_due, 0) AS early_n_assessments,
       coalesce(n_late, 0) AS early_late_count,
       coalesce(n_sent, 0) AS early_submissions,
       mean_sent AS early_submit_mean_score
FROM $build_early_features LEFT JOIN known USING (code_module, code_presentation, id_student)
