WITH feature_rows AS MATERIALIZED (SELECT *, window_day AS variant FROM $weekly_model_rows)
SELECT code_module, code_presentation, id_student, final_result, at_risk, window_day,
       format('Week {} (d{})', window_day // 7, window_day) AS week_label,
       risk_probability, risk_tier,
       CASE WHEN final_result IS NOT NULL
            THEN arg_max(risk_probability, window_day) OVER enrollment
                 - arg_min(risk_probability, window_day) OVER enrollment END AS risk_delta_w1_w3,
       CASE WHEN risk_delta_w1_w3 <= -0.05 THEN 'falling' WHEN risk_delta_w1_w3 <= 0.05 THEN 'stable'
            WHEN risk_delta_w1_w3 > 0.05 THEN 'rising' END AS trajectory
FROM feature_rows JOIN $forest_risks USING (code_module, code_presentation, id_student, variant)
WHERE model_name = 'deployed'
WINDOW enrollment AS (PARTITION BY code_module, code_presentation, id_student)
