SELECT code_module, code_presentation, id_student, avg(score) AS mean_score,
       count(score) AS n_assessments, sum(late)::BIGINT AS late_submission_count,
       avg(date_submitted) AS avg_days_to_submit
FROM $submissions_with_due_dates
GROUP BY ALL
