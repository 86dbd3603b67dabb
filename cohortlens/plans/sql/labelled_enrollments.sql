SELECT *, CASE WHEN final_result IN ('Withdrawn', 'Fail') THEN 1 ELSE 0 END AS at_risk
FROM student_info
