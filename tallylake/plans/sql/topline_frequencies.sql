WITH given AS (
    SELECT ano_pesquisa, question, [answer] AS answers FROM {{single_choice_answers}}
    UNION ALL
    SELECT ano_pesquisa, question, list_distinct([p FOR p IN pieces IF p <> '']) FROM {{list_answers}}
),
based AS (SELECT *, count(*) OVER (PARTITION BY ano_pesquisa, question) AS answered FROM given WHERE len(answers) > 0)
SELECT ano_pesquisa, question, answer, count(*) AS total, answered, 100 * count(*) / answered AS pct
FROM (SELECT *, unnest(answers) AS answer FROM based)
GROUP BY ano_pesquisa, question, answer, answered
