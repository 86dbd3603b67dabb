SELECT code_module, code_presentation, id_student, at_risk,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY at_risk)) AS balanced_weight,
       CASE WHEN at_risk = 0 THEN 1
            ELSE sum(1 - at_risk) OVER () / sum(at_risk) OVER () END AS boosting_weight
FROM $labelled_enrollments
