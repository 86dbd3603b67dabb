SELECT code_module, code_presentation, id_student, final_result, at_risk, gender, region,
       highest_education, imd_band, age_band, num_of_prev_attempts, studied_credits, disability,
       s.* EXCLUDE (code_module, code_presentation, id_student, at_risk)
FROM student_info
JOIN $weekly_feature_snapshots AS s USING (code_module, code_presentation, id_student)
