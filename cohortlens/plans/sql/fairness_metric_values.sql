SELECT attribute, group_name, n, metric, v
FROM $fairness_group_metrics
UNPIVOT INCLUDE NULLS (v FOR metric IN (selection_rate, tpr_recall, fnr_missed, "precision"))
