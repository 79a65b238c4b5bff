WITH files AS (SELECT * FROM {{named_headers}} LEFT JOIN {{csv_records}} USING (file_id)),
sizes AS (SELECT ano_pesquisa, count(record_no) AS records FROM files GROUP BY ALL HAVING records > 0),
cells AS (SELECT ano_pesquisa, unnest(names) AS column_name, unnest(cells) AS cell FROM files)
SELECT ano_pesquisa, column_name, records, count(cell) AS filled
FROM cells JOIN sizes USING (ano_pesquisa)
WHERE column_name NOT IN ('ano_pesquisa', 'data_ingestao_silver')
GROUP BY ALL
UNION ALL
SELECT ano_pesquisa, unnest(['ano_pesquisa', 'data_ingestao_silver']), records, records FROM sizes
