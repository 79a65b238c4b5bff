SELECT column_name, cell AS "value", count(*) AS estimate, (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS filled
FROM responses UNPIVOT (cell FOR column_name IN (id, cargo, linguagens_utilizadas, cloud_utilizada))
GROUP BY column_name, cell
QUALIFY 100 * estimate >= filled
