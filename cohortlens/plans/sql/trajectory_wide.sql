SELECT code_module, code_presentation, id_student, final_result, at_risk,
       max(risk_probability) FILTER (window_day = 7) AS risk_d7,
       max(risk_probability) FILTER (window_day = 14) AS risk_d14,
       max(risk_probability) FILTER (window_day = 21) AS risk_d21,
       risk_delta_w1_w3, trajectory
FROM $risk_trajectory
WHERE final_result IS NOT NULL
GROUP BY ALL
