SELECT cargo, count(*) AS tot, count(*) FILTER (band_low > 16000) AS alta, 100 * alta / tot AS pct,
       100 * count(*) FILTER (is_high) / tot AS standard_pct
FROM {{read_responses}}
WHERE starts_with(ano_pesquisa, '2025') AND cargo IS NOT NULL
GROUP BY cargo
HAVING tot >= 10 AND alta > 0
ORDER BY pct DESC, cargo
LIMIT 10
