SELECT q_0_a_token AS id,
       CASE WHEN q_1_a_idade SIMILAR TO ' *[+-]?\d+(\.\d+)? *'
            THEN TRY_CAST(trunc(TRY_CAST(q_1_a_idade AS DOUBLE)) AS INTEGER) END AS idade,
       q_1_b_genero AS genero,
       q_1_c_cor_raca_etnia AS cor_raca_etnia,
       q_1_i_estado_onde_mora AS estado,
       q_1_i_2_regiao_onde_mora AS regiao,
       q_1_l_nivel_de_ensino AS nivel_ensino,
       q_2_f_cargo_atual AS cargo,
       q_2_g_nivel AS senioridade,
       q_2_h_faixa_salarial AS faixa_salarial,
       q_2_q_modelo_de_trabalho_atual AS modelo_trabalho,
       q_4_j_usa_chatgpt_ou_copilot_no_trabalho AS uso_ia_generativa,
       q_4_c_linguagem_preferida AS linguagens_utilizadas,
       q_4_e_cloud_dia_a_dia AS cloud_utilizada,
       ano_pesquisa
FROM silver_2025_2026
UNION ALL BY NAME
SELECT q_0_a_token AS id,
       TRY_CAST(trunc(q_1_a_idade) AS INTEGER) AS idade,
       q_1_b_genero AS genero,
       q_1_c_cor_raca_etnia AS cor_raca_etnia,
       q_1_i_estado_onde_mora AS estado,
       q_1_i_2_regiao_onde_mora AS regiao,
       q_1_l_nivel_de_ensino AS nivel_ensino,
       q_2_f_cargo_atual AS cargo,
       q_2_g_nivel AS senioridade,
       q_2_h_faixa_salarial AS faixa_salarial,
       q_2_r_modelo_de_trabalho_atual AS modelo_trabalho,
       q_4_m_usa_chatgpt_ou_copilot_no_trabalho AS uso_ia_generativa,
       q_4_d_linguagem_de_programacao_dia_a_dia AS linguagens_utilizadas,
       q_4_h_cloud_dia_a_dia AS cloud_utilizada,
       ano_pesquisa
FROM silver_2024
UNION ALL BY NAME
SELECT id::VARCHAR AS id,
       idade,
       genero,
       cor_raca_etnia,
       estado_onde_mora AS estado,
       regiao_onde_mora AS regiao,
       nivel_de_ensino AS nivel_ensino,
       cargo_atual AS cargo,
       nivel AS senioridade,
       faixa_salarial,
       quais_das_linguagens_listadas_abaixo_voc_utiliza_no_trabalho AS linguagens_utilizadas,
       dentre_as_op_es_listadas_qual_sua_cloud_preferida AS cloud_utilizada,
       ano_pesquisa
FROM silver_2023
