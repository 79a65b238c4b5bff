-- One row per form and non-blank answer to a list question, with the answer's pieces.
SELECT ano_pesquisa, question, [trim(p, ' ') FOR p IN regexp_split_to_array(answer, ',[[:space:]]*')] AS pieces
FROM responses UNPIVOT (answer FOR question IN (uso_ia_generativa, linguagens_utilizadas, cloud_utilizada))
WHERE trim(answer, ' ') <> ''
