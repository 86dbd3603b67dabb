SELECT code_module, code_presentation, id_student,
       row_number() OVER (PARTITION BY code_module, code_presentation, id_student
                          ORDER BY abs(shap_value) DESC, feature)::INT AS driver_rank,
       feature, shap_value,
       CASE WHEN shap_value >= 0 THEN 'increases risk' ELSE 'lowers risk' END AS direction
FROM $shap_values
QUALIFY driver_rank <= 6
