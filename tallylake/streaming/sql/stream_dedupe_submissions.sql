SELECT DISTINCT submission_id, change_kind, ano_pesquisa, id, submitted_at,
       CASE WHEN submitted_at IS NULL THEN 'unknown'
            WHEN submitted_at > received_at THEN 'clock_ahead'
            WHEN received_at > submitted_at + INTERVAL 24 HOURS THEN 'late'
            ELSE 'on_time' END AS timeliness
FROM submissions
