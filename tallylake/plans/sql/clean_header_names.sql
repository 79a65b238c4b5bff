SELECT file_id, generate_subscripts(names, 1)::INTEGER AS header_no,
       unnest(headers) AS raw_header, unnest(names) AS column_name
FROM {{named_headers}}
