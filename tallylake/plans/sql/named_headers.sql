-- Each non-empty file's raw headers and column names, which are settled from left to right.
WITH RECURSIVE labelled AS (
    SELECT file_id, ano_pesquisa, cells AS headers, [
        CASE WHEN ano_pesquisa = '2023' THEN regexp_replace(
            header,
            '^\s*\(\s*(?:''[^'']*''|"[^"]*")\s*,\s*(''[^'']*''|"[^"]*")\s*(?:,\s*(?:''[^'']*''|"[^"]*")\s*)*,?\s*\)\s*$',
            '\1'
        ) ELSE header END
        FOR header IN cells
    ] AS labels
    FROM {{parsed_records}}
    WHERE record_no = 0
),
naming AS (
    SELECT *, []::VARCHAR[] AS names FROM labelled
    UNION ALL
    SELECT file_id, ano_pesquisa, headers, labels, list_append(names, list_filter(
        [wanted] || [wanted || '_' || n FOR n IN range(1, len(names) + 1)], lambda name: NOT list_contains(names, name)
    )[1])
    FROM (
        SELECT *, coalesce(
            nullif(trim(lower(regexp_replace(labels[len(names) + 1], '[^a-zA-Z0-9]+', '_', 'g')), '_'), ''),
            'col_' || (len(names) + 1)
        ) AS wanted
        FROM naming
        WHERE len(names) < len(labels)
    )
)
SELECT file_id, ano_pesquisa, headers, names FROM naming WHERE len(names) = len(labels)
