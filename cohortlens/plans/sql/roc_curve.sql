SELECT model_name, row_number() OVER falling AS point_no, risk_probability AS threshold,
       sum(sum(at_risk)) OVER falling::BIGINT AS tp,
       sum(sum(1 - at_risk)) OVER falling::BIGINT AS fp,
       tp / nullif(sum(sum(at_risk)) OVER (PARTITION BY model_name), 0) AS tpr,
       fp / nullif(sum(sum(1 - at_risk)) OVER (PARTITION BY model_name), 0) AS fpr
FROM $model_scores
GROUP BY model_name, risk_probability
WINDOW falling AS (PARTITION BY model_name ORDER BY risk_probability DESC)
