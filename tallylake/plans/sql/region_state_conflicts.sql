WITH homes AS (
    SELECT ano_pesquisa, estado, regiao
    FROM responses
    SEMI JOIN (SELECT *, option_text AS estado FROM answer_options WHERE question = 'estado') USING (ano_pesquisa, estado)
    SEMI JOIN (SELECT *, option_text AS regiao FROM answer_options WHERE question = 'regiao') USING (ano_pesquisa, regiao)
),
usual AS (
    SELECT estado, regiao AS usual_region FROM homes GROUP BY estado, regiao
    QUALIFY row_number() OVER (PARTITION BY estado ORDER BY count(*) DESC, regiao) = 1
),
states AS (SELECT ano_pesquisa, estado, count(*) AS base FROM homes GROUP BY ALL)
SELECT ano_pesquisa, estado, regiao, usual_region, count(*) AS total, 100 * count(*) / any_value(base) AS pct
FROM homes JOIN usual USING (estado) JOIN states USING (ano_pesquisa, estado)
WHERE regiao <> usual_region
GROUP BY ALL
