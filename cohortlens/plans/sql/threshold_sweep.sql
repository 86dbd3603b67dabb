-- Reads the caller's scores(series, at_risk, risk_probability).
SELECT series, threshold,
       count(*) FILTER (at_risk = 1 AND risk_probability >= threshold) AS tp,
       count(*) FILTER (at_risk = 1 AND risk_probability < threshold) AS fn,
       count(*) FILTER (at_risk = 0 AND risk_probability >= threshold) AS fp,
       count(*) FILTER (at_risk = 0 AND risk_probability < threshold) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       (tp + fp) / count(*) AS flagged_rate,
       (3 * fn + fp)::DOUBLE AS total_cost
FROM (SELECT *, unnest(range(5, 96)) / 100 AS threshold FROM scores)
GROUP BY series, threshold
