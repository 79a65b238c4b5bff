WITH counts AS (
    SELECT ano_pesquisa, column_name, cell, count(*) AS n
    FROM (SELECT * REPLACE (idade::VARCHAR AS idade) FROM responses)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ano_pesquisa))))
    GROUP BY ALL
)
SELECT ano_pesquisa, column_name,
       sum(n)::BIGINT AS total,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS "nulls",
       coalesce(sum(n) FILTER (trim(cell, ' ') = ''), 0)::BIGINT AS blanks,
       count(cell) AS distinct_values,
       max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY ALL
