SELECT row_number() OVER (ORDER BY risk_probability DESC, code_module, code_presentation,
                                   id_student)::INT AS risk_rank,
       code_module, code_presentation, id_student, final_result, risk_probability, risk_tier
FROM $score_cohort
QUALIFY risk_rank <= 10
