SELECT request_id, e.code_module, e.code_presentation, e.id_student, scenario_name
FROM advisor_requests AS r
JOIN student_info AS e
  ON e.id_student = r.id_student
 AND e.code_module = coalesce(r.code_module, e.code_module)
 AND e.code_presentation = coalesce(r.code_presentation, e.code_presentation)
