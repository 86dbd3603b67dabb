WITH raw_scores AS MATERIALIZED (
    SELECT code_module, code_presentation, id_student, at_risk, risk_probability FROM $score_cohort
)
SELECT * FROM $calibrated_scores
