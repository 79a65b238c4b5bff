-- One row per form and non-blank answer to a single-choice question.
SELECT * FROM (
    SELECT form, ano_pesquisa, unnest([
        {'no': 1, 'question': 'genero', 'answer': genero},
        {'no': 2, 'question': 'cor_raca_etnia', 'answer': cor_raca_etnia},
        {'no': 3, 'question': 'estado', 'answer': estado},
        {'no': 4, 'question': 'regiao', 'answer': regiao},
        {'no': 5, 'question': 'nivel_ensino', 'answer': nivel_ensino},
        {'no': 6, 'question': 'cargo', 'answer': cargo},
        {'no': 7, 'question': 'senioridade', 'answer': senioridade},
        {'no': 8, 'question': 'faixa_salarial', 'answer': faixa_salarial},
        {'no': 9, 'question': 'modelo_trabalho', 'answer': modelo_trabalho}
    ], recursive := true)
    FROM (SELECT *, row_number() OVER () AS form FROM responses)
)
WHERE trim(answer, ' ') <> ''
