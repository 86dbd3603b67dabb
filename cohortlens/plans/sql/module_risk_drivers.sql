SELECT code_module,
       row_number() OVER (PARTITION BY code_module
                          ORDER BY avg(abs(shap_value)) DESC, feature)::INT AS driver_rank,
       feature, count(*) AS n_high_risk, avg(abs(shap_value)) AS mean_abs_shap,
       avg(shap_value) AS mean_shap
FROM $shap_values JOIN $score_cohort USING (code_module, code_presentation, id_student)
WHERE risk_tier = 'High'
GROUP BY code_module, feature
QUALIFY driver_rank <= 15
