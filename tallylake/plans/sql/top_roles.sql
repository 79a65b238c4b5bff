SELECT cargo, count(*) AS total
FROM responses
WHERE starts_with(ano_pesquisa, '2025') AND trim(cargo, ' ') <> ''
GROUP BY ALL
ORDER BY count(*) DESC, cargo
LIMIT 10
