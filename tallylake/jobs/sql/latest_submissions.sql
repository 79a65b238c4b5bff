-- Each respondent's winning submission, withdrawals included.
SELECT * EXCLUDE (submitted_at, received_at, device_id, duration_s)
FROM submissions
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ano_pesquisa, id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1
