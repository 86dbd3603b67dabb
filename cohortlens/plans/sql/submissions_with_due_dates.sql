SELECT id_assessment, code_module, code_presentation, id_student, date_submitted, score,
       date AS due_day, CASE WHEN date_submitted > date THEN 1 ELSE 0 END AS late
FROM student_assessment JOIN assessments USING (id_assessment)
