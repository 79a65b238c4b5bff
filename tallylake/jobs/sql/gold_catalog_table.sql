SELECT ano_pesquisa, count(*) AS total, count(*) - count(id) AS null_ids, count(DISTINCT id) AS distinct_ids,
       min(idade) AS min_idade, max(idade) AS max_idade,
       count(modelo_trabalho) AS with_work_model, count(uso_ia_generativa) AS with_ai_answer
FROM responses
GROUP BY ALL
