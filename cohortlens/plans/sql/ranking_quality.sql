-- Reads the caller's scores(series, at_risk, risk_probability).
WITH placed AS (
    SELECT *, risk_probability >= 0.5 AS is_flagged,
           sum(1 - at_risk) OVER (PARTITION BY series ORDER BY risk_probability)
               - sum(1 - at_risk) OVER (PARTITION BY series, risk_probability) / 2 AS others_beaten,
           avg(at_risk) OVER (PARTITION BY series ORDER BY risk_probability DESC) AS precision_here
    FROM scores
)
SELECT series,
       avg(others_beaten) FILTER (at_risk = 1) / nullif(sum(1 - at_risk), 0) AS roc_auc,
       coalesce(avg(precision_here) FILTER (at_risk = 1), 0) AS pr_auc,
       coalesce(avg(at_risk) FILTER (is_flagged), 0) AS precision,
       coalesce(avg(is_flagged::INT) FILTER (at_risk = 1), 0) AS recall
FROM placed
GROUP BY series
