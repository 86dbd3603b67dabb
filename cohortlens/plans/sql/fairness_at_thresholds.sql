SELECT choice, attribute, group_name, threshold, count(*) AS n,
       avg((risk_probability >= threshold)::INT) AS selection_rate,
       avg((risk_probability < threshold)::INT) FILTER (at_risk = 1) AS fnr_missed,
       avg((risk_probability >= threshold)::INT) FILTER (at_risk = 0) AS fpr
FROM $group_memberships JOIN $threshold_comparison ON model_name = 'deployed'
GROUP BY ALL
HAVING n >= 30
