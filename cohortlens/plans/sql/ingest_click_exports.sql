WITH files AS (
    SELECT file_id,
           list_filter(
               string_split(
                   replace(regexp_replace(csv_text, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)),
                   chr(10)),
               lambda line: line <> '') AS lines
    FROM vle_exports
),
records AS (
    SELECT file_id, string_split(replace(lines[1], '"', ''), ',') AS names,
           string_split(replace(unnest(lines[2:]), '"', ''), ',') AS cells
    FROM files
),
texts AS (
    SELECT *, ['code_module', 'code_presentation', 'id_student', 'id_site', 'date', 'sum_click'] AS wanted,
           list_transform(wanted, lambda name: nullif(cells[list_position(names, name)], '')) AS v
    FROM records
),
judged AS (
    SELECT file_id, v,
           CASE WHEN NOT list_has_all(names, wanted) THEN 'missing_column'
                WHEN len(cells) <> len(names) THEN 'field_count'
                WHEN list_count(v[1:3]) < 3 THEN 'missing_key'
                WHEN list_bool_or(list_transform(v[3:6], lambda x: NOT regexp_full_match(x, '-?[0-9]+')))
                     OR list_count(TRY_CAST(v[3:4] AS BIGINT[])) < list_count(v[3:4])
                     OR list_count(TRY_CAST(v[5:6] AS INT[])) < list_count(v[5:6]) THEN 'bad_number'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN v END AS kept
    FROM texts
)
SELECT file_id, status, kept[1] AS code_module, kept[2] AS code_presentation,
       kept[3]::BIGINT AS id_student, kept[4]::BIGINT AS id_site, kept[5]::INT AS date,
       kept[6]::INT AS sum_click
FROM judged
