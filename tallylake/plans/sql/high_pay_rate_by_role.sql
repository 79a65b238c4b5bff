SELECT cargo, count(*) AS tot, count(*) FILTER (is_high) AS alta, 100 * alta / tot AS pct
FROM {{read_responses}}
WHERE starts_with(ano_pesquisa, '2025') AND cargo IS NOT NULL
GROUP BY cargo
HAVING count(*) >= 10 AND bool_or(is_high)
ORDER BY pct DESC, cargo
LIMIT 10
