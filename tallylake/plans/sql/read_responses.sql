-- The responses with what the analyses read from their answers.
WITH split AS (
    SELECT *,
           regexp_extract_all(replace(faixa_salarial, '.', ''), '[0-9]+')::DOUBLE[] AS amounts,
           contains(lower(faixa_salarial), 'acima de') AS open_band,
           [trim(p, ' ') FOR p IN regexp_split_to_array(linguagens_utilizadas, ',[[:space:]]*')] AS lang_pieces,
           [trim(p, ' ') FOR p IN regexp_split_to_array(cloud_utilizada, ',[[:space:]]*')] AS cloud_pieces
    FROM responses
),
banded AS (
    SELECT *,
           CASE WHEN len(amounts) = 2 AND amounts[1] < amounts[2] THEN amounts
                WHEN len(amounts) = 1 AND open_band THEN amounts
                WHEN len(amounts) = 1 AND amounts[1] > 0 THEN [0, amounts[1]] END AS band
    FROM split
)
SELECT *,
       band[1] AS band_low,
       band[2] AS band_high,
       list_avg(band) AS pay,
       coalesce(contains(faixa_salarial, '16.001') OR open_band, false) AS is_high,
       CASE contains(uso_ia_generativa, 'Não utilizo') WHEN true THEN 'Não usa' WHEN false THEN 'Usa IA' END AS status,
       list_distinct([p FOR p IN lang_pieces IF p <> '']) AS langs,
       list_distinct([p FOR p IN cloud_pieces IF p <> '']) AS clouds
FROM banded
