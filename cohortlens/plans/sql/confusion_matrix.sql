SELECT model_name, cell // 2 AS at_risk, cell % 2 AS predicted_at_risk,
       count(*) FILTER (2 * s.at_risk + s.predicted_at_risk = cell) AS n
FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM $model_scores) AS s
GROUP BY model_name, cell
