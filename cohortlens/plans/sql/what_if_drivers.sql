WITH asked AS (SELECT *, scenario_name AS variant FROM $request_matches),
feature_rows AS MATERIALIZED (
    SELECT * FROM $changed_rows
    SEMI JOIN asked USING (code_module, code_presentation, id_student, variant)
),
strongest AS (
    SELECT * FROM $shapley_contributions
    QUALIFY row_number() OVER (PARTITION BY code_module, code_presentation, id_student, variant
                               ORDER BY abs(shap_value) DESC, feature) <= 8
)
SELECT request_id, code_module, code_presentation, id_student, scenario_name,
       risk_probability AS new_risk,
       row_number() OVER (PARTITION BY request_id, code_module, code_presentation
                          ORDER BY shap_value, feature)::INT AS display_order,
       feature, shap_value,
       CASE WHEN shap_value >= 0 THEN 'increases risk' ELSE 'lowers risk' END AS direction
FROM asked
JOIN strongest USING (code_module, code_presentation, id_student, variant)
JOIN $forest_risks USING (code_module, code_presentation, id_student, variant)
WHERE model_name = 'deployed'
