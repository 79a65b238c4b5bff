WITH winners AS (
    SELECT *, CASE WHEN contains(uso_ia_generativa, 'Não utilizo') THEN 'Não usa' ELSE 'Usa IA' END AS status
    FROM submissions
    WHERE starts_with(ano_pesquisa, '2025') AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1
)
SELECT senioridade, status, count(*) AS total, 100 * count(*) / sum(count(*)) OVER (PARTITION BY senioridade) AS pct
FROM winners
WHERE change_kind <> 'withdraw' AND senioridade IS NOT NULL AND uso_ia_generativa IS NOT NULL
GROUP BY senioridade, status
