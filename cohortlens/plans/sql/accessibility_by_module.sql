SELECT code_module, sum(h.n_feedback)::BIGINT AS n_feedback,
       sum(h.n_accessibility_flags)::BIGINT AS n_accessibility_flags,
       avg(h.accessibility_flag_rate) AS avg_accessibility_flag_rate,
       round_even(sum(h.n_accessibility_flags) / sum(h.n_feedback) * 1000, 0) / 1000
           AS accessibility_flag_rate
FROM $accessibility_heatmap AS h
GROUP BY code_module
