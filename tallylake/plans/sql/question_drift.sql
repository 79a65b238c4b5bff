WITH counted AS (
    SELECT '2023' AS edition, * FROM (SELECT (count(COLUMNS(*)), typeof(min(COLUMNS(*)))) AS '\0' FROM silver_2023)
    UNPIVOT (facts FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT '2024' AS edition, * FROM (SELECT (count(COLUMNS(*)), typeof(min(COLUMNS(*)))) AS '\0' FROM silver_2024)
    UNPIVOT (facts FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT '2025_2026' AS edition, * FROM (SELECT (count(COLUMNS(*)), typeof(min(COLUMNS(*)))) AS '\0' FROM silver_2025_2026)
    UNPIVOT (facts FOR name IN (COLUMNS(*)))
)
SELECT regexp_replace(name, '^q_\d+_[a-z]_(\d+_)*', '') AS question,
       min(name) FILTER (edition = '2023') AS column_2023,
       min(name) FILTER (edition = '2024') AS column_2024,
       min(name) FILTER (edition = '2025_2026') AS column_2025_2026,
       min(facts[1]) FILTER (edition = '2023') AS filled_2023,
       min(facts[1]) FILTER (edition = '2024') AS filled_2024,
       min(facts[1]) FILTER (edition = '2025_2026') AS filled_2025_2026,
       count(DISTINCT facts[2]) > 1 AS type_changed
FROM counted
WHERE name NOT IN ('ano_pesquisa', 'data_ingestao_silver')
GROUP BY ALL
