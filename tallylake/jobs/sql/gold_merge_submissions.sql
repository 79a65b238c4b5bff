SELECT * FROM responses ANTI JOIN submissions USING (ano_pesquisa, id)
UNION ALL BY NAME
SELECT * EXCLUDE (submission_id, change_kind) FROM {{latest_submissions}} WHERE change_kind <> 'withdraw'
