SELECT table_name, column_name, count(*) - count(content) AS n_null,
       100 * n_null / count(*) AS pct_null,
       row_number() OVER (PARTITION BY table_name ORDER BY n_null DESC, column_name)::INT AS null_rank
FROM $raw_cells
GROUP BY table_name, column_name
HAVING n_null > 0
