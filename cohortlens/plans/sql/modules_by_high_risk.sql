SELECT row_number() OVER (ORDER BY pct_high_risk DESC, code_module)::INT AS module_rank,
       code_module, n_students, n_high_risk, pct_high_risk
FROM $risk_by_module
