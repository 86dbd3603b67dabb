WITH contributions AS MATERIALIZED $shap_values
SELECT code_module, code_presentation, id_student, feature, driver_rank, feature_value, shap_value
FROM contributions JOIN $feature_importance USING (feature)
WHERE driver_rank <= 15
