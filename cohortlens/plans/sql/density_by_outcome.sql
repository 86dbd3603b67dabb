WITH observations AS (
    SELECT * FROM $measure_values
    WHERE v IS NOT NULL
      AND measure IN ('total_clicks', 'mean_score', 'early_clicks', 'early_mean_score')
),
grid AS (
    SELECT measure, i::INT AS grid_index, lo + i * ((hi - lo) / 199) AS x
    FROM (SELECT measure, min(v) AS lo, max(v) AS hi, unnest(range(200)) AS i
          FROM observations GROUP BY measure)
),
kernels AS (
    SELECT measure, at_risk, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth
    FROM observations GROUP BY ALL HAVING count(DISTINCT v) > 1
),
densities AS (
    SELECT measure, at_risk, grid_index, x, bandwidth,
           avg(exp(-pow((x - v) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM observations JOIN kernels USING (measure, at_risk) JOIN grid USING (measure)
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM densities
