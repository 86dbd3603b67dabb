SELECT table_name, column_name,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(c.data_type) END AS data_type,
       count(*) AS n_rows,
       count(*) - count(nullif(content, '')) AS n_null,
       sum(CASE c.data_type
               WHEN 'VARCHAR' THEN length(nullif(content, ''))
               WHEN 'BIGINT' THEN (TRY_CAST(content AS BIGINT) % 1000 + 1000) % 1000
               ELSE TRY_CAST(content AS DOUBLE)
           END) AS control_total
FROM $raw_cells AS c
GROUP BY ALL
