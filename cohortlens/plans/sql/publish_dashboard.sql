WITH manifest(table_name, n_rows, n_columns, control_total) AS (
    SELECT 'student_risk_full', count(*), 8, sum(risk_probability) FROM $score_cohort
    UNION ALL SELECT 'risk_by_module', count(*), 10, sum(n_high_risk) FROM $risk_by_module
    UNION ALL SELECT 'risk_by_presentation', count(*), 7, sum(pct_high_risk)
    FROM $risk_by_presentation
    UNION ALL SELECT 'shap_drivers', count(*), 4, sum(mean_abs_shap) FROM $shap_driver_ranking
    UNION ALL SELECT 'accessibility_heatmap', count(*), 6, sum(n_accessibility_flags)
    FROM $accessibility_heatmap
    UNION ALL SELECT 'feedback_themes', count(*), 4, sum(n_feedback) FROM $feedback_themes
    UNION ALL SELECT 'module_risk_accessibility', count(*), 14, sum(n_feedback)
    FROM $module_risk_accessibility
)
SELECT * REPLACE (coalesce(control_total, 0) AS control_total) FROM manifest
