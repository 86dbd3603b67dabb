SELECT table_name, n_rows, count(*)::INT AS n_columns FROM $load_raw_tables GROUP BY ALL
