SELECT feedback_id, student_id, course_id, week, feedback_text, true_label,
       answer.category AS predicted_category, answer.confidence AS confidence_score,
       answer.method AS classification_method,
       (answer.category = 'accessibility_issue')::INT AS accessibility_flag
FROM (
    SELECT k.*, CASE
        WHEN k.accessibility_flag = 1 THEN
            {category: 'accessibility_issue', confidence: 0.85, method: 'hybrid_accessibility_gate'}
        WHEN z.confidence_score >= 0.45 THEN
            {category: z.predicted_category, confidence: z.confidence_score, method: 'zero_shot'}
        ELSE {category: k.predicted_category, confidence: k.confidence_score,
              method: 'hybrid_low_confidence'}
    END AS answer
    FROM $classify_feedback AS k JOIN $zero_shot_classify AS z USING (feedback_id)
)
