WITH answers AS MATERIALIZED {{single_choice_answers}},
cells AS (
    SELECT a.ano_pesquisa, a.question AS question_a, b.question AS question_b, a.answer AS x, b.answer AS y,
           count(*) AS n
    FROM answers AS a JOIN answers AS b ON a.form = b.form AND a.no < b.no
    GROUP BY ALL
),
margins AS (
    SELECT *,
           sum(n) OVER (PARTITION BY ano_pesquisa, question_a, question_b, x) AS nx,
           sum(n) OVER (PARTITION BY ano_pesquisa, question_a, question_b, y) AS ny
    FROM cells
),
pairs AS (
    SELECT ano_pesquisa, question_a, question_b, sum(n)::BIGINT AS total,
           count(DISTINCT x) AS levels_a, count(DISTINCT y) AS levels_b,
           greatest(fsum(n * n / (nx * ny)) - 1, 0) AS phi_square
    FROM margins
    GROUP BY ALL
)
SELECT * EXCLUDE (phi_square),
       CASE WHEN least(levels_a, levels_b) > 1 THEN total * phi_square ELSE 0 END AS chi_square,
       sqrt(phi_square / nullif(least(levels_a, levels_b) - 1, 0)) AS cramers_v
FROM pairs
