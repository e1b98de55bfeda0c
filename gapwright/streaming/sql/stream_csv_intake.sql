WITH files AS (
    SELECT *, regexp_extract_all(regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''), '[^\r\n]+')
                  AS records
    FROM (SELECT DISTINCT file_name, content FROM landed_files WHERE dataset = 'award_rankings')
),
split AS (
    SELECT *, if(regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",]*))+'),
                 list_transform(
                     regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1),
                     lambda field: if(field ^@ '"', replace(field[2:-2], '""', '"'), field)),
                 NULL) AS fields
    FROM (
        SELECT file_name, records[1] AS header, unnest(records) AS record,
               generate_subscripts(records, 1) AS record_no
        FROM files
    )
)
SELECT file_name,
       nullif(fields[1], '') AS world_rank,
       nullif(fields[2], '') AS university_name,
       nullif(fields[3], '')::DOUBLE AS total_score,
       nullif(fields[4], '')::DOUBLE AS alumni,
       nullif(fields[5], '')::DOUBLE AS award,
       nullif(fields[6], '')::DOUBLE AS hici,
       nullif(fields[7], '')::DOUBLE AS ns,
       nullif(fields[8], '')::DOUBLE AS pub,
       nullif(fields[9], '')::DOUBLE AS pcp,
       nullif(fields[10], '')::INTEGER AS year
FROM split
WHERE header = 'world_rank,university_name,total_score,alumni,award,hici,ns,pub,pcp,year'
  AND record_no > 1 AND len(fields) = 10 AND regexp_full_match(fields[10], '[0-9]{0,4}')
  AND list_bool_and([regexp_full_match(field, '(-?[0-9]+(\.[0-9]+)?)?') FOR field IN fields[3:9]])
