WITH rates AS (
    SELECT ano_pesquisa, cargo, count(*) AS tot, count(*) FILTER (is_high) AS alta, 1.96::DOUBLE AS z
    FROM {{read_responses}}
    WHERE cargo IS NOT NULL
    GROUP BY ano_pesquisa, cargo
    HAVING count(*) >= 10
),
scored AS (
    SELECT *, alta / tot AS p,
           (p + z * z / (2 * tot)) / (1 + z * z / tot) AS centre,
           z * sqrt(p * (1 - p) / tot + z * z / (4 * tot * tot)) / (1 + z * z / tot) AS reach
    FROM rates
)
SELECT ano_pesquisa, cargo, tot, alta, 100 * alta / tot AS pct,
       CASE WHEN alta = 0 THEN 0 ELSE 100 * (centre - reach) END AS low_pct,
       CASE WHEN alta = tot THEN 100 ELSE 100 * (centre + reach) END AS high_pct
FROM scored
