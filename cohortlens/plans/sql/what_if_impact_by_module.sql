SELECT code_module, scenario_name, count(*) AS n_students, avg(risk_delta) AS mean_risk_delta,
       count(*) FILTER (old_tier = 'High' AND new_tier <> 'High') AS n_left_high,
       count(*) FILTER (old_tier <> 'High' AND new_tier = 'High') AS n_entered_high,
       row_number() OVER (PARTITION BY code_module
                          ORDER BY mean_risk_delta, scenario_name)::INT AS scenario_rank
FROM $what_if_scores
GROUP BY code_module, scenario_name
