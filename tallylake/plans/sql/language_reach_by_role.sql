WITH used AS (
    SELECT cargo, langs, count(*) OVER (PARTITION BY cargo) AS respondents
    FROM {{read_responses}}
    WHERE starts_with(ano_pesquisa, '2025') AND trim(cargo, ' ') <> '' AND len(langs) > 0
)
SELECT cargo, lang, count(*) AS total, respondents, 100 * count(*) / respondents AS pct
FROM (SELECT *, unnest(langs) AS lang FROM used WHERE respondents >= 10)
GROUP BY cargo, lang, respondents
