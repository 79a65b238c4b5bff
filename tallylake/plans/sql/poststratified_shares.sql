WITH weighted AS (
    SELECT r.ano_pesquisa, modelo_trabalho, population / count(*) OVER (PARTITION BY r.ano_pesquisa, regiao) AS weight
    FROM responses AS r
    JOIN population_targets AS t ON r.ano_pesquisa = t.ano_pesquisa AND question = 'regiao' AND regiao = option_text
    WHERE trim(modelo_trabalho, ' ') <> ''
)
SELECT ano_pesquisa, modelo_trabalho, count(*) AS total, fsum(weight) AS estimated_people,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY ano_pesquisa) AS raw_pct,
       100 * fsum(weight) / sum(fsum(weight)) OVER (PARTITION BY ano_pesquisa) AS weighted_pct
FROM weighted
GROUP BY ano_pesquisa, modelo_trabalho
