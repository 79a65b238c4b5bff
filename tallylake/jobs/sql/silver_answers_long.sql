SELECT ano_pesquisa, row_id AS id, column_name,
       CASE WHEN stored_type = 'VARCHAR' THEN cell END AS text_value,
       CASE WHEN stored_type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN cell::DOUBLE
            WHEN stored_type = 'BOOLEAN' THEN cell::BOOLEAN::DOUBLE END AS number_value,
       CASE WHEN stored_type IN ('DATE', 'TIMESTAMP') THEN cell::TIMESTAMP END AS time_value
FROM {{silver_cells}}
WHERE column_name NOT IN ('id', 'q_0_a_token', 'data_ingestao_silver')
