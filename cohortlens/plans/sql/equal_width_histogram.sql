-- Reads the caller's observations(measure, series, v, bins).
WITH extents AS (
    SELECT measure, bins, CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END::DOUBLE AS pad,
           min(v) - pad AS lo, max(v) + pad AS hi
    FROM observations GROUP BY measure, bins
),
edges AS (
    SELECT measure, bin::INT AS bin, bin = bins - 1 AS is_last,
           lo + bin * ((hi - lo) / bins) AS bin_lower,
           CASE WHEN is_last THEN hi ELSE lo + (bin + 1) * ((hi - lo) / bins) END AS bin_upper
    FROM (SELECT *, unnest(range(bins)) AS bin FROM extents)
)
SELECT measure, series, bin, bin_lower, bin_upper,
       count(*) FILTER (v >= bin_lower AND (v < bin_upper OR is_last)) AS n
FROM observations JOIN edges USING (measure)
GROUP BY ALL
