SELECT model_name, choice, * EXCLUDE (model_name, choice, loss)
FROM (
    SELECT *, unnest(['cost-optimal', 'F1-optimal', 'default 0.50', 'High tier 0.60']) AS choice,
           unnest([total_cost, -f1, abs(threshold - 0.5), abs(threshold - 0.6)]) AS loss
    FROM $cost_curve
)
QUALIFY row_number() OVER (PARTITION BY model_name, choice ORDER BY loss, threshold) = 1
