WITH answers AS MATERIALIZED {{single_choice_answers}},
cells AS (
    SELECT b.ano_pesquisa, b.question AS banner, b.answer AS segment, q.question, q.answer, count(*) AS total
    FROM answers AS b JOIN answers AS q ON b.form = q.form AND b.question <> q.question
    WHERE b.question IN ('genero', 'cor_raca_etnia', 'regiao', 'senioridade')
    GROUP BY ALL
)
SELECT *,
       (sum(total) OVER in_segment)::BIGINT AS base,
       100 * total / sum(total) OVER in_segment AS pct,
       (total / sum(total) OVER in_segment) / (sum(total) OVER with_answer / sum(total) OVER everyone) AS representation
FROM cells
WINDOW everyone AS (PARTITION BY ano_pesquisa, banner, question),
       in_segment AS (PARTITION BY ano_pesquisa, banner, question, segment),
       with_answer AS (PARTITION BY ano_pesquisa, banner, question, answer)
