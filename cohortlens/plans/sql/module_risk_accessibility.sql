SELECT * REPLACE (coalesce(n_feedback, 0) AS n_feedback,
                  coalesce(n_accessibility_flags, 0) AS n_accessibility_flags)
FROM $risk_by_module LEFT JOIN $accessibility_by_module USING (code_module)
