WITH scores AS MATERIALIZED $what_if_scores,
raw_scores AS (SELECT DISTINCT unnest([old_risk, new_risk]) AS risk_probability FROM scores),
shown AS MATERIALIZED (
    SELECT risk_probability AS raw, coalesce(calibrated_probability, raw) AS risk,
           CASE WHEN risk >= 0.6 - 1e-12 THEN 'High' WHEN risk >= 0.4 - 1e-12 THEN 'Medium'
                ELSE 'Low' END AS tier
    FROM $calibrated_scores
)
SELECT request_id, code_module, code_presentation, id_student, scenario_name,
       o.risk AS old_risk, n.risk AS new_risk, n.risk - o.risk AS risk_delta,
       o.tier AS old_tier, n.tier AS new_tier, o.tier <> n.tier AS tier_changed,
       display_order, feature, shap_value, direction
FROM $what_if_drivers AS d
JOIN scores AS s USING (code_module, code_presentation, id_student, scenario_name)
JOIN shown AS o ON o.raw = s.old_risk
JOIN shown AS n ON n.raw = s.new_risk
