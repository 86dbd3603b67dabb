SELECT attribute, group_name, count(*) AS n, avg(at_risk) AS base_rate,
       avg(predicted_at_risk) AS selection_rate,
       avg(predicted_at_risk) FILTER (at_risk = 1) AS tpr_recall,
       avg(1 - predicted_at_risk) FILTER (at_risk = 1) AS fnr_missed,
       avg(predicted_at_risk) FILTER (at_risk = 0) AS fpr,
       avg(at_risk) FILTER (predicted_at_risk = 1) AS precision,
       avg((at_risk = predicted_at_risk)::INT) AS accuracy,
       avg(risk_probability) AS mean_predicted_prob
FROM $group_memberships
GROUP BY ALL
HAVING n >= 30
