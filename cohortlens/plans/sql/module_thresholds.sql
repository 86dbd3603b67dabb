WITH scores AS (SELECT code_module AS series, at_risk, risk_probability FROM $score_cohort)
SELECT * RENAME (series AS code_module),
       max(total_cost) FILTER (threshold = 0.5) OVER (PARTITION BY series) AS cost_at_default
FROM $threshold_sweep
QUALIFY row_number() OVER (PARTITION BY series ORDER BY total_cost, threshold) = 1
