-- What each category is about, in the order in which ties are decided.
WITH descriptions(priority, category, phrase) AS (VALUES
    (1, 'accessibility_issue', 'barriers for learners with disabilities such as screen readers, '
                               || 'captions, transcripts, contrast, or assistive technology'),
    (2, 'content_quality', 'unclear or poor course materials, explanations, or teaching quality'),
    (3, 'pacing', 'the course pace, workload, or deadlines feel too fast, rushed, or overwhelming'),
    (4, 'technical_issue', 'platform or system failures such as login problems, uploads, crashes, '
                           || 'or website outages'),
    (5, 'positive', 'the student is praising or expressing satisfaction with the course')
),
hypothesis_words AS (
    SELECT DISTINCT priority, category, lower(unnest(regexp_extract_all(
        'This student course feedback is about ' || phrase || '.', '[A-Za-z]+'))) AS word
    FROM descriptions
),
premise_words AS (
    SELECT DISTINCT feedback_id, lower(unnest(regexp_extract_all(
        'Online course student feedback: ' || coalesce(feedback_text, ''), '[A-Za-z]+'))) AS word
    FROM feedback
),
logits AS (
    SELECT feedback_id, priority, category, count(*) AS logit
    FROM premise_words JOIN hypothesis_words USING (word) GROUP BY ALL
)
SELECT feedback_id, first(category ORDER BY logit DESC, priority) AS predicted_category,
       round(exp(max(logit)) / sum(exp(logit)), 4) AS confidence_score
FROM logits
GROUP BY feedback_id
