WITH paid AS (
    SELECT ano_pesquisa, pay, genero = 'Feminino' AS woman,
           CASE WHEN cargo IS NOT NULL AND senioridade IS NOT NULL AND genero = 'Feminino' THEN
               avg(pay) FILTER (genero = 'Masculino') OVER (PARTITION BY ano_pesquisa, cargo, senioridade)
           END AS peer_pay
    FROM {{read_responses}}
    WHERE pay IS NOT NULL AND genero IN ('Masculino', 'Feminino')
)
SELECT ano_pesquisa, count(*) FILTER (woman) AS women, count(*) FILTER (NOT woman) AS men,
       100 * (1 - avg(pay) FILTER (woman) / nullif(avg(pay) FILTER (NOT woman), 0)) AS raw_gap_pct,
       count(peer_pay) AS matched_women,
       100 * (1 - sum(pay) FILTER (peer_pay IS NOT NULL) / nullif(fsum(peer_pay), 0)) AS adjusted_gap_pct
FROM paid
GROUP BY ALL
HAVING women > 0 AND men > 0
