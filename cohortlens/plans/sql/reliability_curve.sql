SELECT model_name, bin, bin * 0.1::DOUBLE AS bin_lower, (bin + 1) * 0.1::DOUBLE AS bin_upper,
       count(*) AS n, avg(risk_probability) AS mean_predicted, avg(at_risk) AS observed_frequency
FROM (
    SELECT *, len(list_filter(range(1, 10), lambda i: i * 0.1::DOUBLE <= risk_probability))::INT AS bin
    FROM $model_scores
)
GROUP BY model_name, bin
