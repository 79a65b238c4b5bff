SELECT ano_pesquisa, cargo, senioridade, count(*) AS total, avg(pay) AS mean_pay, median(pay) AS median_pay
FROM {{read_responses}}
WHERE pay IS NOT NULL AND trim(cargo, ' ') <> '' AND trim(senioridade, ' ') <> ''
GROUP BY ALL
HAVING count(*) >= 10
