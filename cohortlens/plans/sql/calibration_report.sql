SELECT * FROM (
    SELECT model_name, count(*) AS n, avg(pow(risk_probability - at_risk, 2)) AS brier
    FROM $model_scores GROUP BY ALL
) JOIN (
    SELECT model_name, weighted_avg(abs(mean_predicted - observed_frequency), n) AS ece
    FROM $reliability_curve GROUP BY model_name
) USING (model_name)
