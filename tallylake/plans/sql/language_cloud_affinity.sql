WITH used AS (SELECT ano_pesquisa, langs, clouds FROM {{read_responses}} WHERE len(langs) > 0 AND len(clouds) > 0),
by_lang AS (SELECT *, unnest(langs) AS lang FROM used),
pairs AS (SELECT ano_pesquisa, lang, cloud, count(*) AS total FROM (SELECT *, unnest(clouds) AS cloud FROM by_lang) GROUP BY ALL),
lang_totals AS (SELECT ano_pesquisa, lang, count(*) AS lang_total FROM by_lang GROUP BY ALL),
cloud_totals AS (
    SELECT ano_pesquisa, cloud, count(*) AS cloud_total FROM (SELECT *, unnest(clouds) AS cloud FROM used) GROUP BY ALL
),
bases AS (SELECT ano_pesquisa, count(*) AS base FROM used GROUP BY ALL)
SELECT ano_pesquisa, lang, cloud, total, lang_total, cloud_total, total * base / (lang_total * cloud_total) AS lift
FROM pairs
JOIN lang_totals USING (ano_pesquisa, lang)
JOIN cloud_totals USING (ano_pesquisa, cloud)
JOIN bases USING (ano_pesquisa)
WHERE total >= 10
