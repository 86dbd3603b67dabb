SELECT code_module, code_presentation, id_student, early_clicks, risk_probability, risk_tier,
       predicted_at_risk
FROM $score_cohort JOIN $build_early_features USING (code_module, code_presentation, id_student)
