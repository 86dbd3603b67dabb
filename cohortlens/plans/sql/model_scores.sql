WITH feature_rows AS MATERIALIZED (SELECT *, 0 AS variant FROM $build_early_features)
SELECT model_name, code_module, code_presentation, id_student, final_result, at_risk,
       risk_probability, risk_tier, predicted_at_risk
FROM feature_rows JOIN $forest_risks USING (code_module, code_presentation, id_student)
