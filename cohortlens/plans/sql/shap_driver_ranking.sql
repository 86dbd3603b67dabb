WITH contributions AS $shap_values
SELECT driver_rank, feature,
       array_to_string(
           list_transform(regexp_extract_all(replace(feature, '_', ' '), '\pL+|\PL+'),
                          lambda run: upper(run[1]) || lower(run[2:])),
           '') AS feature_label,
       mean_abs_shap
FROM $feature_importance
