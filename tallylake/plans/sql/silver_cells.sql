-- Every non-null cell of the silver tables as text, with its stored type and its row's id.
WITH cells AS (
    SELECT * FROM (
        SELECT 'silver_2023' AS silver, ano_pesquisa, id::VARCHAR AS row_id,
               [COLUMNS(* EXCLUDE (ano_pesquisa))::VARCHAR, typeof(COLUMNS(* EXCLUDE (ano_pesquisa)))] AS '\0'
        FROM silver_2023
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (silver, ano_pesquisa, row_id))))
    UNION ALL
    SELECT * FROM (
        SELECT 'silver_2024' AS silver, ano_pesquisa, q_0_a_token::VARCHAR AS row_id,
               [COLUMNS(* EXCLUDE (ano_pesquisa))::VARCHAR, typeof(COLUMNS(* EXCLUDE (ano_pesquisa)))] AS '\0'
        FROM silver_2024
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (silver, ano_pesquisa, row_id))))
    UNION ALL
    SELECT * FROM (
        SELECT 'silver_2025_2026' AS silver, ano_pesquisa, q_0_a_token::VARCHAR AS row_id,
               [COLUMNS(* EXCLUDE (ano_pesquisa))::VARCHAR, typeof(COLUMNS(* EXCLUDE (ano_pesquisa)))] AS '\0'
        FROM silver_2025_2026
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (silver, ano_pesquisa, row_id))))
)
SELECT * EXCLUDE (cell), cell[1] AS cell, cell[2] AS stored_type FROM cells WHERE cells.cell[1] IS NOT NULL
