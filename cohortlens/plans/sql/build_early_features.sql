SELECT * EXCLUDE (window_day) FROM $weekly_model_rows WHERE window_day = 21
