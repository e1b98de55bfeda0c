WITH files AS (
    SELECT *, regexp_extract_all(regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''), '[^\r\n]+')
                  AS records
    FROM landed_files
),
split AS (
    SELECT *, if(regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",]*))+'),
                 list_transform(
                     regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1),
                     lambda field: if(field ^@ '"', replace(field[2:-2], '""', '"'), field)),
                 NULL) AS fields
    FROM (
        SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM files
    )
),
cells AS (
    SELECT file_id, generate_subscripts(split.fields, 1)::INTEGER AS column_no,
           unnest(header.fields) AS column_name, split.record_no, unnest(split.fields) AS field
    FROM split JOIN split AS header USING (file_id)
    WHERE header.record_no = 1 AND len(split.fields) = len(header.fields)
)
SELECT file_id, column_no, column_name,
       CASE
           WHEN bool_and(regexp_full_match(given, '-?[0-9]+')) THEN 'integer'
           WHEN bool_and(regexp_full_match(given, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(given) AS n_values
FROM (SELECT *, if(record_no > 1, nullif(field, ''), NULL) AS given FROM cells)
GROUP BY file_id, column_no, column_name
