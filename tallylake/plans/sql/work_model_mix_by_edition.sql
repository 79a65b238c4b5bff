WITH used AS (
    SELECT * FROM responses WHERE trim(modelo_trabalho, ' ') <> ''
),
bases AS (SELECT ano_pesquisa, count(*) AS base FROM used GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(DISTINCT modelo_trabalho) FROM used)) AS modelo_trabalho FROM bases),
counts AS (SELECT ano_pesquisa, modelo_trabalho, count(*) AS n FROM used GROUP BY ALL)
SELECT ano_pesquisa, modelo_trabalho, coalesce(n, 0) AS total, 100 * coalesce(n, 0) / base AS pct
FROM grid LEFT JOIN counts USING (ano_pesquisa, modelo_trabalho)
