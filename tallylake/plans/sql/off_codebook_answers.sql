-- strip_accents stands in for canonical decomposition; the two agree on Latin text.
WITH unknown AS (
    SELECT ano_pesquisa, question, answer, count(*) AS total
    FROM {{single_choice_answers}}
    ANTI JOIN (SELECT *, option_text AS answer FROM answer_options) USING (ano_pesquisa, question, answer)
    GROUP BY ALL
)
SELECT u.ano_pesquisa, u.question, answer, total, arg_min(option_text, option_id) AS repaired
FROM unknown AS u
LEFT JOIN answer_options AS o
    ON u.ano_pesquisa = o.ano_pesquisa AND u.question = o.question
    AND regexp_replace(lower(strip_accents(answer)), '^[[:space:]\x{a0}]+|[[:space:]\x{a0}]+$', '', 'g')
        = regexp_replace(lower(strip_accents(option_text)), '^[[:space:]\x{a0}]+|[[:space:]\x{a0}]+$', '', 'g')
GROUP BY ALL
