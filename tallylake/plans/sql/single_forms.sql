-- The form of each id whose rows within an edition are all equal.
SELECT * FROM (SELECT DISTINCT * FROM responses WHERE trim(id, ' ') <> '')
QUALIFY count(*) OVER (PARTITION BY ano_pesquisa, id) = 1
