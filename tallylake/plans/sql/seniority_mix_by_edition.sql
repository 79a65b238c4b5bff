WITH used AS (
    SELECT *, list_position(['Júnior', 'Pleno', 'Sênior', 'Especialista/Staff+'], senioridade) AS level_order
    FROM responses WHERE trim(senioridade, ' ') <> ''
),
shown AS (SELECT DISTINCT senioridade, level_order FROM used WHERE level_order > 0),
bases AS (SELECT ano_pesquisa, count(*) AS base FROM used GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(shown) FROM shown), recursive := true) FROM bases),
counts AS (SELECT ano_pesquisa, senioridade, count(*) AS n FROM used GROUP BY ALL)
SELECT ano_pesquisa, senioridade, level_order::INTEGER AS level_order,
       coalesce(n, 0) AS total, 100 * coalesce(n, 0) / base AS pct
FROM grid LEFT JOIN counts USING (ano_pesquisa, senioridade)
