SELECT ano_pesquisa, count(*) AS total,
       100 * avg((genero = 'Feminino')::INT) FILTER (genero IN ('Feminino', 'Masculino')) AS women_pct,
       100 * avg((senioridade = 'Júnior')::INT) FILTER (trim(senioridade, ' ') <> '') AS junior_pct,
       100 * avg((status = 'Usa IA')::INT) AS ai_pct,
       100 * avg(is_high::INT) FILTER (trim(faixa_salarial, ' ') <> '') AS high_pay_pct,
       100 * avg(list_contains(langs, 'Python')::INT) FILTER (trim(linguagens_utilizadas, ' ') <> '') AS python_pct,
       100 * avg(list_contains(langs, 'SQL')::INT) FILTER (trim(linguagens_utilizadas, ' ') <> '') AS sql_pct
FROM {{read_responses}}
GROUP BY ano_pesquisa
