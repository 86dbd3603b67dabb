SELECT * EXCLUDE (category), coalesce(category, 'content_quality') AS predicted_category,
       CASE WHEN category IS NULL THEN 0.5 ELSE 0.75 END::DOUBLE AS confidence_score,
       'keyword_fallback' AS classification_method,
       (predicted_category = 'accessibility_issue')::INT AS accessibility_flag
FROM (
    -- The phrases that mark each category, in order of priority.
    SELECT *, CASE
        WHEN regexp_matches(feedback_text,
            'screen reader|caption|transcript|subtitle|assistive|contrast|accessib|'
            || 'couldn''t access|could not access|tagged properly', 'i') THEN 'accessibility_issue'
        WHEN regexp_matches(feedback_text,
            'error|bug|broken|crash|login|upload|platform|quiz closed|website|outage|'
            || 'maintenance|logged me out|marked late', 'i') THEN 'technical_issue'
        WHEN regexp_matches(feedback_text,
            'too fast|rushed|deadline|too many readings|too much|overwhelming|'
            || 'chapters in one week|between tmas|between the midterm', 'i') THEN 'pacing'
        WHEN regexp_matches(feedback_text,
            'great explanations|really helped|really enjoyed|excellent tutor|'
            || 'best online course|very engaging|well structured|well organized', 'i') THEN 'positive'
        WHEN regexp_matches(feedback_text,
            'unclear|confusing|outdated|poor audio|hard to follow|a lot to read', 'i')
            THEN 'content_quality'
    END AS category
    FROM feedback
)
