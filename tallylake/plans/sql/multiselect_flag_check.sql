WITH forms (ano_pesquisa, answer, flags) AS (
    SELECT ano_pesquisa, quais_das_linguagens_listadas_abaixo_voc_utiliza_no_trabalho, [usa_sql, usa_python, usa_r, usa_java]
    FROM silver_2023
    UNION ALL
    SELECT ano_pesquisa, q_4_d_linguagem_de_programacao_dia_a_dia, [q_4_d_1_sql, q_4_d_2_python, q_4_d_3_r, q_4_d_4_java]
    FROM silver_2024
    UNION ALL
    SELECT ano_pesquisa, q_4_c_linguagem_preferida, [q_4_c_1_sql, q_4_c_2_python, q_4_c_3_r, q_4_c_4_java]
    FROM silver_2025_2026
),
pairs AS (SELECT *, unnest(['SQL', 'Python', 'R', 'Java']) AS lang, unnest(flags) AS flag FROM forms),
compared AS (
    SELECT *, list_contains([trim(p, ' ') FOR p IN regexp_split_to_array(answer, ',[[:space:]]*')], lang) AS listed
    FROM pairs
)
SELECT ano_pesquisa, lang,
       count(*) FILTER (listed AND flag = 1) AS in_both,
       count(*) FILTER (listed AND flag = 0) AS list_only,
       count(*) FILTER (NOT listed AND flag = 1) AS flag_only,
       count(*) FILTER (NOT listed AND flag = 0) AS in_neither,
       count(*) FILTER (answer IS NULL OR flag IS NULL OR flag NOT IN (0, 1)) AS undecided
FROM compared
GROUP BY ALL
