SELECT e.*, mean_score, coalesce(n_assessments, 0) AS n_assessments,
       coalesce(late_submission_count, 0) AS late_submission_count, avg_days_to_submit,
       coalesce(total_clicks, 0) AS total_clicks, coalesce(active_days, 0) AS active_days,
       first_activity_day, last_activity_day
FROM $labelled_enrollments AS e
LEFT JOIN $assessment_totals USING (code_module, code_presentation, id_student)
LEFT JOIN $vle_totals USING (code_module, code_presentation, id_student)
