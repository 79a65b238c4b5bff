-- An aggregate over the column `cell`: the first type that every cell fits.
CASE WHEN count(cell) = 0 THEN 'string'
     WHEN bool_and(cell SIMILAR TO '[+-]?\d+') AND count(TRY_CAST(cell AS INTEGER)) = count(cell) THEN 'int'
     WHEN bool_and(cell SIMILAR TO '[+-]?\d+') AND count(TRY_CAST(cell AS BIGINT)) = count(cell) THEN 'bigint'
     WHEN bool_and(cell SIMILAR TO '[+-]?\d+(\.\d+)?') THEN 'double'
     WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
     WHEN bool_and(cell SIMILAR TO '\d{4}-\d\d-\d\d')
          AND count(try_strptime(cell, '%Y-%m-%d')) = count(cell) THEN 'date'
     WHEN bool_and(cell SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
          AND count(try_strptime(cell, '%Y-%m-%d %H:%M:%S')) = count(cell) THEN 'timestamp'
     ELSE 'string' END
