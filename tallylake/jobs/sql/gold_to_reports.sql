SELECT * FROM (
    SELECT 'top_roles', cargo, 'total', total FROM {{top_roles}}
    UNION ALL
    SELECT 'high_pay_volume_by_role', cargo, 'altas', altas FROM {{high_pay_volume_by_role}}
    UNION ALL
    SELECT 'high_pay_rate_by_role', cargo, 'pct', pct FROM {{high_pay_rate_by_role}}
    UNION ALL
    SELECT 'top_languages', lang, 'count', "count" FROM {{top_languages}}
    UNION ALL
    SELECT 'top_clouds', cloud, 'count', "count" FROM {{top_clouds}}
    UNION ALL
    SELECT 'seniority_mix_by_edition', ano_pesquisa, senioridade, pct FROM {{seniority_mix_by_edition}}
    UNION ALL
    SELECT 'gender_mix_by_edition', ano_pesquisa, genero, pct FROM {{gender_mix_by_edition}}
    UNION ALL
    SELECT 'gender_mix_by_seniority', senioridade, genero, pct FROM {{gender_mix_by_seniority}}
    UNION ALL
    SELECT 'ai_use_by_edition', ano_pesquisa, status, pct FROM {{ai_use_by_edition}}
    UNION ALL
    SELECT 'ai_use_by_seniority', senioridade, status, pct FROM {{ai_use_by_seniority}}
    UNION ALL
    SELECT 'region_mix_by_edition', ano_pesquisa, regiao, pct FROM {{region_mix_by_edition}}
    UNION ALL
    SELECT 'work_model_mix_by_edition', ano_pesquisa, modelo_trabalho, pct FROM {{work_model_mix_by_edition}}
) AS points (report, row_label, series, "value")
