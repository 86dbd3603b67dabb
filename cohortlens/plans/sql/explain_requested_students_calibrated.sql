SELECT r.* REPLACE (
           calibrated_probability AS risk_probability,
           CASE WHEN calibrated_probability >= 0.6 - 1e-12 THEN 'High'
                WHEN calibrated_probability >= 0.4 - 1e-12 THEN 'Medium'
                WHEN calibrated_probability IS NOT NULL THEN 'Low' END AS risk_tier)
FROM $explain_requested_students AS r
JOIN $isotonic_calibration AS c USING (code_module, code_presentation, id_student)
