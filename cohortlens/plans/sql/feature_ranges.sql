SELECT feature, 0::DOUBLE AS range_low, coalesce(natural_high, round_even(h, 0)) AS range_high,
       CASE WHEN natural_high IS NOT NULL OR h > 20 THEN 1 ELSE 0.5 END::DOUBLE AS range_step
FROM (
    SELECT feature, greatest(quantile_cont(v, 0.99), 1) AS h,
           CASE WHEN feature LIKE '%score' THEN 100
                WHEN feature = 'days_since_last_login' THEN 21 END AS natural_high
    FROM $actionable_values GROUP BY feature
)
