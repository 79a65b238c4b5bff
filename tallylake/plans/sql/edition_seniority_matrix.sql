SELECT ano_pesquisa, count(*) AS total,
       100 * count(*) FILTER (senioridade = 'Júnior') / count(*) AS junior_pct,
       100 * count(*) FILTER (senioridade = 'Pleno') / count(*) AS pleno_pct,
       100 * count(*) FILTER (senioridade = 'Sênior') / count(*) AS senior_pct,
       100 * count(*) FILTER (senioridade = 'Especialista/Staff+') / count(*) AS especialista_pct
FROM responses
WHERE trim(senioridade, ' ') <> ''
GROUP BY ALL
