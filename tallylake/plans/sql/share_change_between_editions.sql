WITH counts AS (
    SELECT later, question, answer, count(*) FILTER (side = 1) AS c1, count(*) FILTER (side = 2) AS c2
    FROM {{single_choice_answers}} JOIN {{edition_pairs}} USING (ano_pesquisa)
    GROUP BY ALL
),
based AS (
    SELECT *, sum(c1) OVER asked AS n1, sum(c2) OVER asked AS n2, (c1 + c2) / sum(c1 + c2) OVER asked AS p,
           rank() OVER (asked ORDER BY c1 DESC) AS r1, rank() OVER (asked ORDER BY c2 DESC) AS r2
    FROM counts
    WINDOW asked AS (PARTITION BY later, question)
)
SELECT later AS ano_pesquisa, question, answer, 100 * c1 / n1 AS pct_before, 100 * c2 / n2 AS pct_after,
       (CASE WHEN c1 > 0 THEN r1 END)::INTEGER AS rank_before,
       (CASE WHEN c2 > 0 THEN r2 END)::INTEGER AS rank_after,
       pct_after - pct_before AS change_points,
       CASE WHEN p < 1 THEN change_points / 100 / sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) END AS z_score
FROM based
WHERE n1 > 0 AND n2 > 0
