SELECT * EXCLUDE (file_id)
FROM {{gold_rows_of_files}}
WHERE file_id IN (SELECT min(file_id) FROM export_files GROUP BY ano_pesquisa, csv_text)
