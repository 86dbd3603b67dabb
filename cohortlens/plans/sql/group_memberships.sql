SELECT attribute, coalesce(group_name, '(missing)') AS group_name, at_risk, risk_probability,
       predicted_at_risk
FROM (
    SELECT * FROM $score_cohort JOIN student_info USING (code_module, code_presentation, id_student)
)
UNPIVOT INCLUDE NULLS (group_name FOR attribute IN (disability, imd_band, age_band, gender))
