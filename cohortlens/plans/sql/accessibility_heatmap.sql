SELECT course_id AS code_module, week, count(*) AS n_feedback,
       sum(accessibility_flag)::BIGINT AS n_accessibility_flags,
       avg(confidence_score) AS avg_confidence,
       round_even(n_accessibility_flags / n_feedback * 1000, 0) / 1000 AS accessibility_flag_rate
FROM $classify_feedback
WHERE course_id IS NOT NULL AND week IS NOT NULL
GROUP BY course_id, week
