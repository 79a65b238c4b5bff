WITH cells AS (
    SELECT ano_pesquisa, unnest(headers) AS raw_header, unnest(cells) AS cell
    FROM {{named_headers}} LEFT JOIN {{csv_records}} USING (file_id)
),
typed AS (
    SELECT ano_pesquisa, raw_header,
           {{narrowest_type}} AS data_type,
           count(cell) AS filled,
           min(TRY_CAST(cell AS DOUBLE)) AS lowest,
           max(TRY_CAST(cell AS DOUBLE)) AS highest
    FROM cells
    GROUP BY ano_pesquisa, raw_header
)
SELECT * EXCLUDE (lowest, highest),
       CASE WHEN data_type IN ('int', 'bigint', 'double') THEN lowest END AS min_number,
       CASE WHEN data_type IN ('int', 'bigint', 'double') THEN highest END AS max_number
FROM typed
