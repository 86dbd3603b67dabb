WITH scores AS (
    SELECT model_name AS series, at_risk, risk_probability FROM $model_scores
    UNION ALL SELECT 'naive', at_risk, 0 FROM $labelled_enrollments
)
SELECT * RENAME (series AS model_name),
       row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, series)::INT AS model_rank
FROM $ranking_quality
