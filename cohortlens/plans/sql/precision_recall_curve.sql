SELECT model_name, point_no, threshold, tp + fp AS n_flagged, tp / (tp + fp) AS precision,
       coalesce(tpr, 0) AS recall
FROM $roc_curve
