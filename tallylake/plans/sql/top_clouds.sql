SELECT cloud, count(*) AS "count"
FROM (SELECT unnest(cloud_pieces) AS cloud FROM {{read_responses}} WHERE starts_with(ano_pesquisa, '2025'))
GROUP BY ALL
ORDER BY count(*) DESC, cloud
LIMIT 10
