WITH scores AS (SELECT model_name AS series, at_risk, risk_probability FROM $model_scores)
SELECT * RENAME (series AS model_name) FROM $threshold_sweep
