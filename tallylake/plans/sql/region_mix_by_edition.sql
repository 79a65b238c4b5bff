WITH used AS (
    SELECT * FROM responses WHERE trim(regiao, ' ') <> ''
),
bases AS (SELECT ano_pesquisa, count(*) AS base FROM used GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(DISTINCT regiao) FROM used)) AS regiao FROM bases),
counts AS (SELECT ano_pesquisa, regiao, count(*) AS n FROM used GROUP BY ALL)
SELECT ano_pesquisa, regiao, coalesce(n, 0) AS total, 100 * coalesce(n, 0) / base AS pct
FROM grid LEFT JOIN counts USING (ano_pesquisa, regiao)
