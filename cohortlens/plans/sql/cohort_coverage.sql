SELECT count(*) AS n_rows, (SELECT count(*) FROM student_info) AS n_enrollments,
       avg(at_risk) AS at_risk_rate, avg((mean_score IS NULL)::INT) AS share_no_score,
       avg((total_clicks = 0)::INT) AS share_no_clicks
FROM $build_term_table
