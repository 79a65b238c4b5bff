WITH files AS (SELECT * FROM {{named_headers}} LEFT JOIN {{csv_records}} USING (file_id)),
sizes AS (SELECT ano_pesquisa, count(record_no) AS records FROM files GROUP BY ALL),
typed AS (
    SELECT ano_pesquisa, column_name, count(cell) AS filled, max(length(cell)) AS longest,
           bool_or(regexp_matches(cell, '^([+]|-?0[0-9]|-0$)')) AS has_codes,
           {{narrowest_type}} AS narrowest
    FROM (SELECT ano_pesquisa, unnest(names) AS column_name, unnest(cells) AS cell FROM files)
    WHERE column_name NOT IN ('ano_pesquisa', 'data_ingestao_silver')
    GROUP BY ano_pesquisa, column_name
)
SELECT ano_pesquisa, column_name,
       CASE WHEN gold_column <> 'idade' OR has_codes OR narrowest = 'double' AND longest > 15 THEN 'string'
            WHEN narrowest = 'timestamp' THEN 'timestamp_ntz'
            ELSE narrowest END AS data_type,
       records, filled
FROM typed
JOIN sizes USING (ano_pesquisa)
LEFT JOIN (SELECT *, source_column AS column_name FROM {{column_map}}) USING (ano_pesquisa, column_name)
