-- Reads the caller's raw_scores, and puts their risk_probability through the isotonic map.
WITH fit AS MATERIALIZED $isotonic_map
SELECT raw_scores.*,
       coalesce(lo.level + (hi.level - lo.level) * (risk_probability - lo.knot)
                           / nullif(hi.knot - lo.knot, 0),
                lo.level, hi.level) AS calibrated_probability
FROM raw_scores
ASOF LEFT JOIN fit AS lo ON risk_probability >= lo.knot
ASOF LEFT JOIN fit AS hi ON risk_probability <= hi.knot
