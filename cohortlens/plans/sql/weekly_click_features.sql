WITH early AS (
    SELECT * FROM student_vle JOIN (VALUES (7), (14), (21)) AS w(window_day) ON date <= window_day
),
totals AS (
    SELECT code_module, code_presentation, id_student, window_day,
           coalesce(sum(sum_click), 0)::BIGINT AS clicks, count(DISTINCT date) AS n_days,
           min(date) AS first_day, max(date) AS last_day, count(DISTINCT id_site) AS n_sites
    FROM early GROUP BY ALL
),
diversity AS (
    SELECT code_module, code_presentation, id_student, window_day,
           count(DISTINCT activity_type) AS n_types
    FROM early LEFT JOIN vle USING (id_site) GROUP BY ALL
)
SELECT code_module, code_presentation, id_student, window_day,
       clicks AS early_clicks,
       n_days AS early_active_days,
       CASE WHEN clicks <> 0 THEN first_day END AS early_first_activity,
       CASE WHEN clicks <> 0 THEN last_day END AS early_last_activity,
       n_sites AS early_unique_resources,
       CASE WHEN clicks <> 0 THEN window_day - last_day ELSE window_day END AS days_since_last_login,
       n_types AS vle_diversity
FROM totals JOIN diversity USING (code_module, code_presentation, id_student, window_day)
