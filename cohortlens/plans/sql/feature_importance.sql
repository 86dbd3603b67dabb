-- Reads the caller's contributions(feature, shap_value).
SELECT feature, avg(abs(shap_value)) AS mean_abs_shap,
       row_number() OVER (ORDER BY mean_abs_shap DESC, feature)::INT AS driver_rank
FROM contributions
GROUP BY feature
