-- Reads the caller's feature_rows, identified by the enrollment and a variant.
SELECT code_module, code_presentation, id_student, variant, feature,
       CASE WHEN is_indicator THEN (content IS NOT DISTINCT FROM category)::DOUBLE
            ELSE coalesce(TRY_CAST(content AS DOUBLE), fill_value) END AS feature_value
FROM (
    SELECT code_module, code_presentation, id_student, variant,
           COLUMNS(* EXCLUDE (code_module, code_presentation, id_student, variant))::VARCHAR
    FROM feature_rows
)
UNPIVOT INCLUDE NULLS (
    content FOR source_column
    IN (COLUMNS(* EXCLUDE (code_module, code_presentation, id_student, variant)))
)
JOIN model_inputs USING (source_column)
