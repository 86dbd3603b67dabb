WITH observations AS (
    SELECT 'confidence' AS measure, accessibility_flag AS series, confidence_score AS v, 20 AS bins
    FROM $classify_feedback_hybrid
)
SELECT * EXCLUDE (measure) RENAME (series AS accessibility_flag) FROM $equal_width_histogram
