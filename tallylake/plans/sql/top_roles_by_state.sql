SELECT ano_pesquisa, estado,
       (row_number() OVER (PARTITION BY ano_pesquisa, estado ORDER BY count(*) DESC, cargo))::INTEGER AS place,
       cargo,
       count(*) AS total,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY ano_pesquisa, estado) AS pct
FROM responses
WHERE trim(estado, ' ') <> '' AND trim(cargo, ' ') <> ''
GROUP BY ano_pesquisa, estado, cargo
QUALIFY place <= 10
