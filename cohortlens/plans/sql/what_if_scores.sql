WITH new_scores AS (WITH feature_rows AS MATERIALIZED $changed_rows SELECT * FROM $forest_risks)
SELECT variant AS scenario_name, code_module, code_presentation, id_student,
       o.risk_probability AS old_risk, n.risk_probability AS new_risk,
       new_risk - old_risk AS risk_delta, o.risk_tier AS old_tier, n.risk_tier AS new_tier,
       old_tier <> new_tier AS tier_changed
FROM new_scores AS n JOIN $score_cohort AS o USING (code_module, code_presentation, id_student)
WHERE model_name = 'deployed'
