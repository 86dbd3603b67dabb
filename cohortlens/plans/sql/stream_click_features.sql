SELECT * EXCLUDE (window_day) FROM $weekly_click_features WHERE window_day = 21
