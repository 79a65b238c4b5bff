WITH people AS (
    SELECT id IN (SELECT id FROM responses WHERE ano_pesquisa = '2025_2026') AS is_back,
           unnest(['genero', 'regiao', 'senioridade', 'modelo_trabalho']) AS question,
           unnest([genero, regiao, senioridade, modelo_trabalho]) AS answer
    FROM {{single_forms}}
    WHERE ano_pesquisa = '2024'
),
segments AS (
    SELECT question, answer, count(*) AS n, count(*) FILTER (is_back) AS returned, 1.96::DOUBLE AS z
    FROM people
    WHERE trim(answer, ' ') <> ''
    GROUP BY question, answer
),
scored AS (
    SELECT *, returned / n AS p,
           (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS reach
    FROM segments
)
SELECT question, answer, n AS respondents, returned, 100 * returned / n AS pct,
       100 * (centre - reach) AS low_pct, 100 * (centre + reach) AS high_pct
FROM scored
