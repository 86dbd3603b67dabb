SELECT pool_module, pool_tier,
       row_number() OVER (PARTITION BY pool_module, pool_tier
                          ORDER BY risk_probability DESC, code_module, code_presentation,
                                   id_student)::INT AS risk_rank,
       code_module, code_presentation, id_student, final_result, risk_probability, risk_tier
FROM (
    SELECT *, unnest([code_module, code_module, '(any)', '(any)']) AS pool_module,
           unnest([risk_tier, '(any)', risk_tier, '(any)']) AS pool_tier
    FROM $score_cohort
)
QUALIFY risk_rank <= 300
