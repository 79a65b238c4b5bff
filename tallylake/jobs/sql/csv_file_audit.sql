WITH parsed AS (
    SELECT *, first(len(cells)) OVER (PARTITION BY file_id ORDER BY record_no) AS width FROM {{parsed_records}}
),
files AS (
    SELECT file_id, ano_pesquisa,
           nullif(first(file_id) OVER (PARTITION BY ano_pesquisa, csv_text ORDER BY arrived_at, file_id), file_id) AS copy_of
    FROM export_files
)
SELECT file_id, ano_pesquisa,
       coalesce(max(width), 0)::INTEGER AS header_cells,
       count(*) FILTER (record_no > 0) AS records,
       count(*) FILTER (len(cells) < width) AS short_records,
       count(*) FILTER (len(cells) > width) AS long_records,
       count(*) FILTER (record_no > 0 AND contains(record, chr(10))) AS multiline_records,
       copy_of
FROM files LEFT JOIN parsed USING (file_id, ano_pesquisa)
GROUP BY ALL
