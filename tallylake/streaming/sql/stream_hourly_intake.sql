SELECT date_trunc('hour', submitted_at) AS hour_start, regiao,
       count(*) FILTER (change_kind <> 'withdraw') AS answers,
       count(*) FILTER (change_kind = 'withdraw') AS withdrawals,
       count(*) FILTER (received_at > submitted_at + INTERVAL 24 HOURS) AS late,
       avg(duration_s) AS mean_duration_s
FROM (SELECT DISTINCT * FROM submissions)
WHERE submitted_at IS NOT NULL
GROUP BY ALL
