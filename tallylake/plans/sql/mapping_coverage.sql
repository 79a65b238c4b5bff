WITH files AS (
    SELECT f.ano_pesquisa, names, coalesce(records, 0) AS records
    FROM export_files AS f
    LEFT JOIN {{named_headers}} USING (file_id)
    LEFT JOIN (SELECT file_id, max(record_no) AS records FROM {{parsed_records}} GROUP BY ALL) USING (file_id)
),
counts AS (
    SELECT ano_pesquisa, gold_column, source_column,
           count(names) AS files,
           count(*) FILTER (list_contains(names, source_column)) AS files_with_source,
           sum(CASE WHEN list_contains(names, source_column) THEN 0 ELSE records END)::BIGINT AS records_without_source
    FROM files JOIN {{column_map}} USING (ano_pesquisa)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN source_column IS NULL THEN 'unmapped'
            WHEN files_with_source = 0 THEN 'missing'
            WHEN files_with_source = files THEN 'complete'
            ELSE 'partial' END AS status
FROM counts
