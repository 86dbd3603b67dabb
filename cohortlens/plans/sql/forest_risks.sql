-- Walks the caller's feature_rows down every tree of every model.
WITH RECURSIVE encoded AS MATERIALIZED $encoded_rows,
walk AS (
    SELECT code_module, code_presentation, id_student, variant,
           unnest((SELECT list(node_id) FROM model_nodes WHERE node_depth = 0)) AS node_id
    FROM feature_rows
    UNION ALL
    SELECT code_module, code_presentation, id_student, variant,
           CASE WHEN feature_value <= threshold THEN left_id ELSE right_id END
    FROM walk
    JOIN model_nodes USING (node_id)
    JOIN encoded USING (code_module, code_presentation, id_student, variant, feature)
    WHERE NOT is_leaf
)
SELECT code_module, code_presentation, id_student, variant, model_name,
       sum(leaf_value) / count(*) AS risk_probability,
       CASE WHEN risk_probability >= 0.6 THEN 'High' WHEN risk_probability >= 0.4 THEN 'Medium'
            ELSE 'Low' END AS risk_tier,
       (risk_probability >= 0.5)::INT AS predicted_at_risk
FROM walk JOIN model_nodes USING (node_id)
WHERE is_leaf
GROUP BY code_module, code_presentation, id_student, variant, model_name
