WITH used AS (
    SELECT * FROM responses WHERE genero IN ('Masculino', 'Feminino')
),
bases AS (SELECT ano_pesquisa, count(*) AS base FROM used GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(DISTINCT genero) FROM used)) AS genero FROM bases),
counts AS (SELECT ano_pesquisa, genero, count(*) AS n FROM used GROUP BY ALL)
SELECT ano_pesquisa, genero, coalesce(n, 0) AS total, 100 * coalesce(n, 0) / base AS pct
FROM grid LEFT JOIN counts USING (ano_pesquisa, genero)
