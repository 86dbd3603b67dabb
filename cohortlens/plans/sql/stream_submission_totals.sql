SELECT * FROM $assessment_totals
