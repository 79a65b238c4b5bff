WITH forms AS (
    SELECT ano_pesquisa, [
        {'no': 1, 'question': 'genero', 'answer': genero},
        {'no': 2, 'question': 'cor_raca_etnia', 'answer': cor_raca_etnia},
        {'no': 3, 'question': 'estado', 'answer': estado},
        {'no': 4, 'question': 'regiao', 'answer': regiao},
        {'no': 5, 'question': 'nivel_ensino', 'answer': nivel_ensino},
        {'no': 6, 'question': 'cargo', 'answer': cargo},
        {'no': 7, 'question': 'senioridade', 'answer': senioridade},
        {'no': 8, 'question': 'faixa_salarial', 'answer': faixa_salarial},
        {'no': 9, 'question': 'modelo_trabalho', 'answer': modelo_trabalho},
        {'no': 10, 'question': 'linguagens_utilizadas', 'answer': linguagens_utilizadas},
        {'no': 11, 'question': 'cloud_utilizada', 'answer': cloud_utilizada},
        {'no': 12, 'question': 'uso_ia_generativa', 'answer': uso_ia_generativa}
    ] AS cells
    FROM responses
),
steps AS (
    SELECT ano_pesquisa, list_max([c.no FOR c IN cells IF trim(c.answer, ' ') <> '']) AS last_no,
           unnest(cells, recursive := true)
    FROM forms
)
SELECT ano_pesquisa, question, no AS question_no,
       count(*) FILTER (trim(answer, ' ') <> '') AS answered,
       count(*) FILTER (last_no >= no) AS reached,
       count(*) FILTER (last_no = no) AS stopped,
       100 * reached / count(*) AS reached_pct
FROM steps
GROUP BY ano_pesquisa, question, no
