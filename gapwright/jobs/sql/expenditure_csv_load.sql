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
        SELECT file_id, records[1] AS header, unnest(records) AS record,
               generate_subscripts(records, 1) AS record_no
        FROM files
    )
)
SELECT file_id,
       nullif(fields[1], '') AS country,
       nullif(fields[2], '') AS institute_type,
       nullif(fields[3], '') AS direct_expenditure_type,
       nullif(fields[4], '')::DOUBLE AS y1995,
       nullif(fields[5], '')::DOUBLE AS y2000,
       nullif(fields[6], '')::DOUBLE AS y2005,
       nullif(fields[7], '')::DOUBLE AS y2009,
       nullif(fields[8], '')::DOUBLE AS y2010,
       nullif(fields[9], '')::DOUBLE AS y2011
FROM split
WHERE header = 'country,institute_type,direct_expenditure_type,1995,2000,2005,2009,2010,2011'
  AND record_no > 1 AND len(fields) = 9
  AND list_bool_and([regexp_full_match(field, '(-?[0-9]+(\.[0-9]+)?)?') FOR field IN fields[4:]])
