-- The gold row of every CSV record, with the file it comes from.
WITH mapped AS (
    SELECT file_id, record_no, ano_pesquisa, map_from_entries(list((gold_column, cells[list_position(names, source_column)]))) AS gold
    FROM {{named_headers}} JOIN {{csv_records}} USING (file_id) JOIN {{column_map}} USING (ano_pesquisa)
    GROUP BY ALL
)
SELECT file_id,
       gold['id'] AS id,
       CASE WHEN gold['idade'] SIMILAR TO ' *[+-]?\d+(\.\d+)? *'
            THEN TRY_CAST(trunc(TRY_CAST(gold['idade'] AS DOUBLE)) AS INTEGER) END AS idade,
       gold['genero'] AS genero,
       gold['cor_raca_etnia'] AS cor_raca_etnia,
       gold['estado'] AS estado,
       gold['regiao'] AS regiao,
       gold['nivel_ensino'] AS nivel_ensino,
       gold['cargo'] AS cargo,
       gold['senioridade'] AS senioridade,
       gold['faixa_salarial'] AS faixa_salarial,
       gold['modelo_trabalho'] AS modelo_trabalho,
       gold['uso_ia_generativa'] AS uso_ia_generativa,
       gold['linguagens_utilizadas'] AS linguagens_utilizadas,
       gold['cloud_utilizada'] AS cloud_utilizada,
       ano_pesquisa
FROM mapped
