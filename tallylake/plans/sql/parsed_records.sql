-- Every record of every file with its cells; the header is record 0.
WITH split AS (
    SELECT file_id, ano_pesquisa,
           regexp_extract_all(regexp_replace(csv_text, '^\x{feff}', '') || chr(10), '((?:"[^"]*"|[^"])*?)\r?\n', 1) AS lines
    FROM export_files
),
records AS (
    SELECT file_id, ano_pesquisa, unnest(kept) AS record, generate_subscripts(kept, 1) - 1 AS record_no
    FROM (SELECT *, [line FOR line IN lines IF line <> ''] AS kept FROM split)
)
SELECT *, [
    CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
    FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
] AS cells
FROM records
