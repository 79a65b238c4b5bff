-- A value is wrapped in a list so that null counts as one.
SELECT ano_pesquisa, id, count(*) AS total, count(DISTINCT r) AS versions,
       concat_ws(',',
           CASE WHEN count(DISTINCT [idade]) > 1 THEN 'idade' END,
           CASE WHEN count(DISTINCT [genero]) > 1 THEN 'genero' END,
           CASE WHEN count(DISTINCT [cor_raca_etnia]) > 1 THEN 'cor_raca_etnia' END,
           CASE WHEN count(DISTINCT [estado]) > 1 THEN 'estado' END,
           CASE WHEN count(DISTINCT [regiao]) > 1 THEN 'regiao' END,
           CASE WHEN count(DISTINCT [nivel_ensino]) > 1 THEN 'nivel_ensino' END,
           CASE WHEN count(DISTINCT [cargo]) > 1 THEN 'cargo' END,
           CASE WHEN count(DISTINCT [senioridade]) > 1 THEN 'senioridade' END,
           CASE WHEN count(DISTINCT [faixa_salarial]) > 1 THEN 'faixa_salarial' END,
           CASE WHEN count(DISTINCT [modelo_trabalho]) > 1 THEN 'modelo_trabalho' END,
           CASE WHEN count(DISTINCT [uso_ia_generativa]) > 1 THEN 'uso_ia_generativa' END,
           CASE WHEN count(DISTINCT [linguagens_utilizadas]) > 1 THEN 'linguagens_utilizadas' END,
           CASE WHEN count(DISTINCT [cloud_utilizada]) > 1 THEN 'cloud_utilizada' END
       ) AS differing_columns
FROM responses AS r
WHERE trim(id, ' ') <> ''
GROUP BY ano_pesquisa, id
HAVING count(*) > 1
