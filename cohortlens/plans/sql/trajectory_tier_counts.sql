SELECT window_day, risk_tier, count(*) AS n FROM $risk_trajectory GROUP BY ALL
