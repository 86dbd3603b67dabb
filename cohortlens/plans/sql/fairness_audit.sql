SELECT attribute, metric, min(v) AS min_value, max(v) AS max_value, max(v) - min(v) AS gap,
       first(group_name ORDER BY CASE metric WHEN 'fnr_missed' THEN -v ELSE v END, group_name)
           FILTER (v IS NOT NULL) AS worst_group
FROM $fairness_metric_values
GROUP BY attribute, metric
