SELECT attribute, metric, first(group_name ORDER BY n DESC, group_name) AS reference_group,
       first(v ORDER BY n DESC, group_name) AS reference_value, min(v) AS min_value,
       min_value / nullif(reference_value, 0) AS ratio_to_reference,
       min_value / nullif(CASE metric WHEN 'fnr_missed' THEN min(v) ELSE max(v) END, 0)
           AS ratio_to_best
FROM $fairness_metric_values
GROUP BY attribute, metric
