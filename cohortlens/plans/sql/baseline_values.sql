SELECT code_module, code_presentation, id_student, feature, range_high,
       least(greatest(coalesce(v, median(v) OVER (PARTITION BY feature), 0), 0), range_high) AS v
FROM $actionable_values JOIN $feature_ranges USING (feature)
