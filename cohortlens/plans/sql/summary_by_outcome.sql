SELECT measure, at_risk, count(v) AS n, avg(v) AS mean_value, median(v) AS median_value,
       stddev_samp(v) AS std_value
FROM $measure_values
GROUP BY ALL
