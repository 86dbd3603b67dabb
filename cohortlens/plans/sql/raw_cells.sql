-- One row per cell of the five raw tables, with its value as text.
SELECT table_name, column_name, cell.data_type, cell.content FROM (
    UNPIVOT (
        SELECT 'student_info' AS table_name,
               {data_type: typeof(COLUMNS(*)), content: COLUMNS(*)::VARCHAR} FROM student_info
        UNION ALL BY NAME
        SELECT 'student_vle' AS table_name,
               {data_type: typeof(COLUMNS(*)), content: COLUMNS(*)::VARCHAR} FROM student_vle
        UNION ALL BY NAME
        SELECT 'vle' AS table_name,
               {data_type: typeof(COLUMNS(*)), content: COLUMNS(*)::VARCHAR} FROM vle
        UNION ALL BY NAME
        SELECT 'assessments' AS table_name,
               {data_type: typeof(COLUMNS(*)), content: COLUMNS(*)::VARCHAR} FROM assessments
        UNION ALL BY NAME
        SELECT 'student_assessment' AS table_name,
               {data_type: typeof(COLUMNS(*)), content: COLUMNS(*)::VARCHAR} FROM student_assessment
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell
)
