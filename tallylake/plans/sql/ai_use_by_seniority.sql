WITH used AS (
    SELECT * FROM {{read_responses}}
    WHERE starts_with(ano_pesquisa, '2025') AND status IS NOT NULL AND senioridade IS NOT NULL
),
bases AS (SELECT senioridade, count(*) AS base FROM used GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(DISTINCT status) FROM used)) AS status FROM bases),
counts AS (SELECT senioridade, status, count(*) AS n FROM used GROUP BY ALL)
SELECT senioridade, status, coalesce(n, 0) AS total, 100 * coalesce(n, 0) / base AS pct
FROM grid LEFT JOIN counts USING (senioridade, status)
