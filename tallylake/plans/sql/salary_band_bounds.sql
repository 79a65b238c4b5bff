SELECT ano_pesquisa, faixa_salarial, count(*) AS total, band_low, band_high, is_high AS counted_high,
       coalesce(band_low > 16000 AND NOT is_high, false) AS missed_high
FROM {{read_responses}}
WHERE faixa_salarial IS NOT NULL
GROUP BY ALL
