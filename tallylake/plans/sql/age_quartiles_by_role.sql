SELECT ano_pesquisa, cargo, count(*) AS total, avg(idade) AS mean_age,
       quantile_cont(idade::DOUBLE, 0.25) AS p25,
       quantile_cont(idade::DOUBLE, 0.5) AS p50,
       quantile_cont(idade::DOUBLE, 0.75) AS p75
FROM responses
WHERE trim(cargo, ' ') <> '' AND idade BETWEEN 14 AND 100
GROUP BY ALL
HAVING count(*) >= 10
