-- Every enrollment's model inputs under every valid scenario, whose name is the variant.
WITH start AS MATERIALIZED $baseline_values,
valid AS (
    SELECT scenario_name FROM scenarios
    GROUP BY scenario_name HAVING bool_and(feature IN (SELECT feature FROM start))
),
moved AS (
    SELECT code_module, code_presentation, id_student, scenario_name AS variant, feature,
           least(greatest(coalesce(new_value, v), 0), range_high) AS v
    FROM (SELECT *, unnest((SELECT list(scenario_name) FROM valid)) AS scenario_name FROM start)
    LEFT JOIN scenarios USING (scenario_name, feature)
)
SELECT m.*, gender, region, highest_education, imd_band, age_band, disability,
       num_of_prev_attempts, studied_credits, early_late_count
FROM moved
PIVOT (max(v) FOR feature IN (
    early_clicks, early_active_days, early_unique_resources, vle_diversity, early_submissions,
    early_n_assessments, early_mean_score, early_submit_mean_score, days_since_last_login)) AS m
JOIN $build_early_features USING (code_module, code_presentation, id_student)
