SELECT * RENAME (code_module AS course_id, accessibility_flag_rate AS flag_rate)
FROM $accessibility_heatmap
