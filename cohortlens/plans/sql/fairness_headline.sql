SELECT attribute, gap AS miss_rate_gap, worst_group, max_value AS worst_miss_rate
FROM $fairness_audit
WHERE attribute IN ('disability', 'imd_band') AND metric = 'fnr_missed'
