SELECT lang, count(*) AS "count"
FROM (SELECT unnest(lang_pieces) AS lang FROM {{read_responses}} WHERE starts_with(ano_pesquisa, '2025'))
GROUP BY ALL
ORDER BY count(*) DESC, lang
LIMIT 10
