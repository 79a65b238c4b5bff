WITH levels AS (
    SELECT later, senioridade,
           count(*) FILTER (side = 1) AS c1,
           count(*) FILTER (side = 2) AS c2,
           avg(100 * is_high::INTEGER) FILTER (side = 1) AS r1,
           avg(100 * is_high::INTEGER) FILTER (side = 2) AS r2
    FROM {{read_responses}} JOIN {{edition_pairs}} USING (ano_pesquisa)
    WHERE trim(senioridade, ' ') <> ''
    GROUP BY ALL
),
mixed AS (
    SELECT *, c1 / nullif(sum(c1) OVER (PARTITION BY later), 0) AS w1, c2 / nullif(sum(c2) OVER (PARTITION BY later), 0) AS w2
    FROM levels
)
SELECT later AS ano_pesquisa, senioridade, coalesce(r1, r2) AS rate_before, coalesce(r2, r1) AS rate_after,
       (w2 - w1) * (rate_before + rate_after) / 2 AS mix_effect,
       (rate_after - rate_before) * (w1 + w2) / 2 AS rate_effect
FROM mixed
WHERE w1 IS NOT NULL AND w2 IS NOT NULL
