WITH observations AS (
    SELECT measure, at_risk AS series, v, bins
    FROM $measure_values
    JOIN (VALUES ('total_clicks', 40), ('mean_score', 40), ('early_clicks', 30),
                 ('early_mean_score', 30)) AS layout(measure, bins) USING (measure)
    WHERE v IS NOT NULL
)
SELECT * RENAME (series AS at_risk) FROM $equal_width_histogram
