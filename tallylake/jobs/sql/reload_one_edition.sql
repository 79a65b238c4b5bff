SELECT * FROM responses WHERE ano_pesquisa <> '2025_2026'
UNION ALL BY NAME
SELECT * FROM {{silver_to_gold}} WHERE ano_pesquisa = '2025_2026'
