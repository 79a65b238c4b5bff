WITH responses AS MATERIALIZED {{gold_rows_of_files}}
SELECT * FROM {{gold_to_reports}}
