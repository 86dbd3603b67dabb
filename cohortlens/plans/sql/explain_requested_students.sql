SELECT request_id, code_module, code_presentation, id_student, final_result, risk_probability,
       risk_tier, driver_rank, feature, shap_value, direction
FROM $request_matches
JOIN $score_cohort USING (code_module, code_presentation, id_student)
JOIN $top_shap_drivers USING (code_module, code_presentation, id_student)
