SELECT code_module, code_presentation, id_student, c.source_column, feature_index, feature
FROM $category_cells AS c
LEFT JOIN $encoded_feature_names AS f
       ON c.source_column = f.source_column AND c.category IS NOT DISTINCT FROM f.category
