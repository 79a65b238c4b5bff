SELECT grouping(ano_pesquisa, regiao, senioridade, genero)::INTEGER AS rolled_up,
       ano_pesquisa, regiao, senioridade, genero,
       count(*) AS total,
       count(*) FILTER (is_high) AS high_pay,
       count(status) AS ai_answers,
       100 * count(*) FILTER (status = 'Usa IA') / nullif(count(status), 0) AS ai_pct
FROM {{read_responses}}
GROUP BY CUBE (ano_pesquisa, regiao, senioridade, genero)
HAVING count(*) > 0
