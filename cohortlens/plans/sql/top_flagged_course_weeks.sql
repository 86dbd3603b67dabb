SELECT row_number() OVER (ORDER BY n_accessibility_flags DESC, code_module, week)::INT AS flag_rank, *
FROM $accessibility_heatmap
QUALIFY flag_rank <= 10
