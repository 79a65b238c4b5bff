WITH RECURSIVE baskets AS (
    SELECT list_sort(list_concat(['lang:' || o FOR o IN langs], ['cloud:' || o FOR o IN clouds])) AS items, count(*) AS n
    FROM {{read_responses}}
    WHERE starts_with(ano_pesquisa, '2025') AND (len(langs) > 0 OR len(clouds) > 0)
    GROUP BY ALL
),
subsets AS (
    SELECT items, n, []::VARCHAR[] AS chosen, 0::BIGINT AS last FROM baskets
    UNION ALL
    SELECT items, n, list_append(chosen, items[next]), next
    FROM (SELECT *, unnest(range(last + 1, len(items) + 1)) AS next FROM subsets)
)
SELECT array_to_string(chosen, ',') AS tools, len(chosen)::INTEGER AS set_size, sum(n)::BIGINT AS total,
       100 * sum(n) / (SELECT sum(n) FROM baskets) AS pct
FROM subsets
WHERE last > 0
GROUP BY chosen
HAVING sum(n) >= 10 AND 100 * sum(n) >= (SELECT sum(n) FROM baskets)
