SELECT code_module, count(*) AS n_students,
       count(*) FILTER (risk_tier = 'High') AS n_high_risk,
       count(*) FILTER (risk_tier = 'Medium') AS n_medium_risk,
       count(*) FILTER (risk_tier = 'Low') AS n_low_risk,
       avg(risk_probability) AS avg_risk_probability, avg(at_risk) AS actual_at_risk_rate,
       round_even(n_high_risk / n_students * 1000, 0) / 1000 AS pct_high_risk,
       round_even(n_medium_risk / n_students * 1000, 0) / 1000 AS pct_medium_risk,
       round_even(n_low_risk / n_students * 1000, 0) / 1000 AS pct_low_risk
FROM $score_cohort
GROUP BY code_module
