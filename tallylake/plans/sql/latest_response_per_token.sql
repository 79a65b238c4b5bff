WITH forms AS (
    SELECT * REPLACE (
        CASE WHEN q_0_b_enviado_em SIMILAR TO '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d'
             THEN try_strptime(q_0_b_enviado_em, '%d/%m/%Y %H:%M:%S') END AS q_0_b_enviado_em
    )
    FROM silver_2024
    UNION ALL BY NAME
    SELECT * FROM silver_2025_2026
)
SELECT ano_pesquisa, q_0_a_token AS id, q_0_b_enviado_em AS sent_at,
       q_2_f_cargo_atual AS cargo, q_2_g_nivel AS senioridade, q_2_h_faixa_salarial AS faixa_salarial,
       count(*) OVER token AS attempts
FROM forms
WHERE trim(q_0_a_token, ' ') <> ''
WINDOW token AS (PARTITION BY ano_pesquisa, q_0_a_token)
QUALIFY row_number() OVER (
    token ORDER BY sent_at DESC NULLS LAST, cargo NULLS LAST, senioridade NULLS LAST, faixa_salarial NULLS LAST
) = 1
