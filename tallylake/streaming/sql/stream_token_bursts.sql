WITH gaps AS (
    SELECT *, submitted_at > lag(submitted_at) OVER (PARTITION BY ano_pesquisa, id ORDER BY submitted_at)
                             + INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT * FROM submissions WHERE id IS NOT NULL AND submitted_at IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ano_pesquisa, id ORDER BY submitted_at) AS burst FROM gaps
)
SELECT ano_pesquisa, id, min(submitted_at) AS first_at, max(submitted_at) AS last_at,
       count(*) AS total, count(DISTINCT device_id) AS devices
FROM numbered
GROUP BY ano_pesquisa, id, burst
HAVING count(*) >= 3
