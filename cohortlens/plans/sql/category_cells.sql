SELECT code_module, code_presentation, id_student, unnest(range(6)) AS column_no,
       unnest(['gender', 'region', 'highest_education', 'imd_band', 'age_band', 'disability'])
           AS source_column,
       unnest([gender, region, highest_education, imd_band, age_band, disability]) AS category
FROM student_info
