SELECT window_day, week_label, at_risk, avg(risk_probability) AS mean_risk, count(*) AS n
FROM $risk_trajectory
GROUP BY ALL
