WITH checked AS (
    SELECT id, ano_pesquisa, idade, concat_ws(',',
        CASE WHEN coalesce(trim(id, ' '), '') = '' THEN 'missing_id'
             WHEN count(*) OVER (PARTITION BY ano_pesquisa, id) > 1 THEN 'repeated_id' END,
        CASE WHEN idade < 14 OR idade > 100 THEN 'bad_age' END,
        CASE WHEN trim(concat(
            genero, cor_raca_etnia, estado, regiao, nivel_ensino, cargo, senioridade, faixa_salarial, modelo_trabalho,
            uso_ia_generativa, linguagens_utilizadas, cloud_utilizada
        ), ' ') = '' THEN 'no_answers' END
    ) AS reasons
    FROM responses
)
SELECT id, ano_pesquisa, idade, CASE reasons WHEN '' THEN 'accepted' ELSE 'quarantine' END AS destination, reasons
FROM checked
