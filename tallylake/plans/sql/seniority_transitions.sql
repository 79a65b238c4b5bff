WITH single AS (SELECT * FROM {{single_forms}} WHERE trim(senioridade, ' ') <> '')
SELECT a.senioridade AS level_before, b.senioridade AS level_after, count(*) AS total,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY a.senioridade) AS pct,
       count(*) FILTER (trim(a.cargo, ' ') <> '' AND trim(b.cargo, ' ') <> '' AND a.cargo <> b.cargo) AS changed_role
FROM single AS a JOIN single AS b USING (id)
WHERE a.ano_pesquisa = '2024' AND b.ano_pesquisa = '2025_2026'
GROUP BY a.senioridade, b.senioridade
