WITH options AS (
    SELECT *, [trim(p, ' ') FOR p IN regexp_split_to_array(option_text, ',[[:space:]]*')] AS wanted
    FROM answer_options
    WHERE question IN ('uso_ia_generativa', 'linguagens_utilizadas', 'cloud_utilizada')
),
compared AS (
    SELECT *, list_contains([pieces[i + 1:i + len(wanted)] FOR i IN range(len(pieces))], wanted) AS chosen
    FROM options LEFT JOIN {{list_answers}} USING (ano_pesquisa, question)
)
SELECT ano_pesquisa, question, option_text, count(*) FILTER (chosen) AS total, count(pieces) AS answered,
       100 * total / nullif(answered, 0) AS pct
FROM compared
GROUP BY option_id, ano_pesquisa, question, option_text
