-- The cleaned header that feeds each gold column in each edition.
SELECT * FROM (VALUES
    ('2023', 'id', 'id'),
    ('2023', 'idade', 'idade'),
    ('2023', 'genero', 'genero'),
    ('2023', 'cor_raca_etnia', 'cor_raca_etnia'),
    ('2023', 'estado', 'estado_onde_mora'),
    ('2023', 'regiao', 'regiao_onde_mora'),
    ('2023', 'nivel_ensino', 'nivel_de_ensino'),
    ('2023', 'cargo', 'cargo_atual'),
    ('2023', 'senioridade', 'nivel'),
    ('2023', 'faixa_salarial', 'faixa_salarial'),
    ('2023', 'modelo_trabalho', NULL),
    ('2023', 'uso_ia_generativa', NULL),
    ('2023', 'linguagens_utilizadas', 'quais_das_linguagens_listadas_abaixo_voc_utiliza_no_trabalho'),
    ('2023', 'cloud_utilizada', 'dentre_as_op_es_listadas_qual_sua_cloud_preferida'),
    ('2024', 'id', '0_a_token'),
    ('2024', 'idade', '1_a_idade'),
    ('2024', 'genero', '1_b_genero'),
    ('2024', 'cor_raca_etnia', '1_c_cor_raca_etnia'),
    ('2024', 'estado', '1_i_estado_onde_mora'),
    ('2024', 'regiao', '1_i_2_regiao_onde_mora'),
    ('2024', 'nivel_ensino', '1_l_nivel_de_ensino'),
    ('2024', 'cargo', '2_f_cargo_atual'),
    ('2024', 'senioridade', '2_g_nivel'),
    ('2024', 'faixa_salarial', '2_h_faixa_salarial'),
    ('2024', 'modelo_trabalho', '2_r_modelo_de_trabalho_atual'),
    ('2024', 'uso_ia_generativa', '4_m_usa_chatgpt_ou_copilot_no_trabalho'),
    ('2024', 'linguagens_utilizadas', '4_d_linguagem_de_programacao_dia_a_dia'),
    ('2024', 'cloud_utilizada', '4_h_cloud_dia_a_dia'),
    ('2025_2026', 'id', '0_a_token'),
    ('2025_2026', 'idade', '1_a_idade'),
    ('2025_2026', 'genero', '1_b_genero'),
    ('2025_2026', 'cor_raca_etnia', '1_c_cor_raca_etnia'),
    ('2025_2026', 'estado', '1_i_estado_onde_mora'),
    ('2025_2026', 'regiao', '1_i_2_regiao_onde_mora'),
    ('2025_2026', 'nivel_ensino', '1_l_nivel_de_ensino'),
    ('2025_2026', 'cargo', '2_f_cargo_atual'),
    ('2025_2026', 'senioridade', '2_g_nivel'),
    ('2025_2026', 'faixa_salarial', '2_h_faixa_salarial'),
    ('2025_2026', 'modelo_trabalho', '2_q_modelo_de_trabalho_atual'),
    ('2025_2026', 'uso_ia_generativa', '4_j_usa_chatgpt_ou_copilot_no_trabalho'),
    ('2025_2026', 'linguagens_utilizadas', '4_c_linguagem_preferida'),
    ('2025_2026', 'cloud_utilizada', '4_e_cloud_dia_a_dia')
) AS sources (ano_pesquisa, gold_column, source_column)
