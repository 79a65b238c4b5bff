WITH counts AS (
    SELECT silver, column_name, cell, count(*) AS n, sum(count(*)) OVER (PARTITION BY silver, column_name) AS base
    FROM {{silver_cells}}
    WHERE stored_type = 'VARCHAR' AND trim(cell, ' ') <> ''
    GROUP BY silver, column_name, cell
),
pairs AS (
    SELECT a.column_name AS new_column, b.silver AS old_table, b.column_name AS old_column,
           sum(least(a.n * b.base, b.n * a.base)) / max(a.base * b.base) AS overlap, count(*) AS shared_values
    FROM counts AS a JOIN counts AS b USING (cell)
    WHERE a.silver = 'silver_2025_2026' AND b.silver <> 'silver_2025_2026'
    GROUP BY ALL
)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY new_column, old_table ORDER BY overlap DESC, old_column) = 1
