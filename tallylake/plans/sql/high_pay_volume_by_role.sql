SELECT cargo, count(*) AS altas
FROM {{read_responses}}
WHERE starts_with(ano_pesquisa, '2025') AND is_high AND cargo IS NOT NULL
GROUP BY ALL
ORDER BY count(*) DESC, cargo
LIMIT 10
