-- The fit at a score is the greatest, over all starts, of the least mean of a span that covers it.
WITH steps AS MATERIALIZED (
    SELECT risk_probability AS knot, count(*) AS n, sum(at_risk)::BIGINT AS y,
           sum(n) OVER (ORDER BY knot)::BIGINT AS n_through,
           sum(y) OVER (ORDER BY knot)::BIGINT AS y_through
    FROM $score_cohort
    WHERE code_presentation < (SELECT max(code_presentation) FROM student_info)
    GROUP BY knot
),
spans AS (
    SELECT b.knot,
           min((b.y_through - a.y_through + a.y) / (b.n_through - a.n_through + a.n))
               OVER (PARTITION BY a.knot ORDER BY b.knot DESC) AS least_mean
    FROM steps AS a JOIN steps AS b ON a.knot <= b.knot
)
SELECT knot, max(least_mean) AS level FROM spans GROUP BY knot
