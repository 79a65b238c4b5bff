WITH records AS {{parsed_records}}
SELECT file_id, r.record_no::BIGINT AS record_no, [nullif(r.cells[i + 1], '') FOR i IN range(len(h.cells))] AS cells
FROM records AS r JOIN records AS h USING (file_id)
WHERE r.record_no > 0 AND h.record_no = 0
