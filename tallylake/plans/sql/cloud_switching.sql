WITH users AS (
    SELECT id, ano_pesquisa,
           [trim(p, ' ') FOR p IN regexp_split_to_array(cloud_utilizada, ',[[:space:]]*') IF trim(p, ' ') <> ''] AS clouds
    FROM {{single_forms}}
),
moves AS (
    SELECT a.clouds AS earlier, b.clouds AS later, unnest(list_distinct(a.clouds || b.clouds)) AS cloud
    FROM users AS a JOIN users AS b USING (id)
    WHERE a.ano_pesquisa = '2024' AND b.ano_pesquisa = '2025_2026' AND len(a.clouds) > 0 AND len(b.clouds) > 0
)
SELECT cloud,
       count(*) FILTER (list_contains(earlier, cloud) AND list_contains(later, cloud)) AS kept,
       count(*) FILTER (NOT list_contains(later, cloud)) AS lost,
       count(*) FILTER (NOT list_contains(earlier, cloud)) AS gained,
       100 * kept / nullif(kept + lost, 0) AS kept_pct
FROM moves
GROUP BY cloud
