SELECT * REPLACE (nullif(course_id, '') AS course_id, nullif(feedback_text, '') AS feedback_text,
                  nullif(true_label, '') AS true_label)
FROM feedback
