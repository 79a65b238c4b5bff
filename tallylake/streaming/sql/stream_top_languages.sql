WITH named AS (
    SELECT submitted_at::DATE AS sent_on,
           trim(unnest(regexp_split_to_array(linguagens_utilizadas, ',[[:space:]]*')), ' ') AS lang
    FROM (SELECT DISTINCT * FROM submissions)
    WHERE change_kind = 'answer' AND starts_with(ano_pesquisa, '2025') AND submitted_at IS NOT NULL
)
SELECT sent_on, (row_number() OVER (PARTITION BY sent_on ORDER BY count(*) DESC, lang))::INTEGER AS place,
       lang, count(*) AS mentions
FROM named
GROUP BY sent_on, lang
QUALIFY place <= 10
