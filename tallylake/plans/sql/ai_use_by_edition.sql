WITH used AS (
    SELECT * FROM {{read_responses}} WHERE status IS NOT NULL
),
bases AS (SELECT ano_pesquisa, count(*) AS base FROM used GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(DISTINCT status) FROM used)) AS status FROM bases),
counts AS (SELECT ano_pesquisa, status, count(*) AS n FROM used GROUP BY ALL)
SELECT ano_pesquisa, status, coalesce(n, 0) AS total, 100 * coalesce(n, 0) / base AS pct
FROM grid LEFT JOIN counts USING (ano_pesquisa, status)
