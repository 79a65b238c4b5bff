SELECT * EXCLUDE (change_kind) FROM {{latest_submissions}} WHERE change_kind <> 'withdraw'
