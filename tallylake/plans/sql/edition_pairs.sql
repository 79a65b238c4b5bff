-- Each comparison of consecutive editions, named after the later one, and its two sides.
SELECT * FROM (VALUES
    ('2024', '2023', 1), ('2024', '2024', 2), ('2025_2026', '2024', 1), ('2025_2026', '2025_2026', 2)
) AS sides (later, ano_pesquisa, side)
