SELECT attribute, group_name, count(*) AS n, avg(at_risk) AS at_risk_rate
FROM $labelled_enrollments
UNPIVOT (group_name FOR attribute IN (gender, highest_education, age_band, disability, imd_band))
GROUP BY ALL
