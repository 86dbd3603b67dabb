WITH scores AS MATERIALIZED (
    SELECT *, window_day AS series, (risk_probability >= 0.5)::INT AS predicted_at_risk,
           sum(predicted_at_risk) OVER (PARTITION BY code_module, code_presentation, id_student
                                        ORDER BY window_day) AS flags_so_far
    FROM $risk_trajectory
),
flags AS (
    SELECT series, count(*) FILTER (predicted_at_risk = 1) AS n_flagged,
           count(*) FILTER (at_risk = 1 AND predicted_at_risk = 1 AND flags_so_far = 1)
               AS n_first_caught
    FROM scores GROUP BY series
)
SELECT series AS window_day, roc_auc, pr_auc, "precision", recall, n_flagged, n_first_caught
FROM $ranking_quality JOIN flags USING (series)
