SELECT code_module, code_presentation, count(*) AS n_students,
       count(*) FILTER (risk_tier = 'High') AS n_high_risk,
       avg(risk_probability) AS avg_risk_probability, avg(at_risk) AS actual_at_risk_rate,
       round_even(n_high_risk / n_students * 1000, 0) / 1000 AS pct_high_risk
FROM $score_cohort
GROUP BY code_module, code_presentation
