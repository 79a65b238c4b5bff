WITH used AS (
    SELECT * FROM responses
    WHERE starts_with(ano_pesquisa, '2025') AND genero IN ('Masculino', 'Feminino') AND senioridade IS NOT NULL
),
bases AS (SELECT senioridade, count(*) AS base FROM used GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(DISTINCT genero) FROM used)) AS genero FROM bases),
counts AS (SELECT senioridade, genero, count(*) AS n FROM used GROUP BY ALL)
SELECT senioridade, genero, coalesce(n, 0) AS total, 100 * coalesce(n, 0) / base AS pct
FROM grid LEFT JOIN counts USING (senioridade, genero)
