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
headers (dataset, header, width) AS (
    VALUES
        ('expenditure',
         'country,institute_type,direct_expenditure_type,1995,2000,2005,2009,2010,2011', 9),
        ('award_rankings',
         'world_rank,university_name,total_score,alumni,award,hici,ns,pub,pcp,year', 10),
        ('school_countries', 'school_name,country', 2)
),
checked AS (
    SELECT file_id, dataset, width,
           CASE WHEN len(records) = 0 THEN 'empty' WHEN records[1] = header THEN 'ok'
                ELSE 'bad_header' END AS status,
           CASE regexp_extract(content, '\r\n|\r|\n')
               WHEN chr(13) || chr(10) THEN 'CRLF' WHEN chr(13) THEN 'CR' WHEN chr(10) THEN 'LF'
           END AS record_end
    FROM files LEFT JOIN headers USING (dataset)
)
SELECT file_id, dataset, status, record_end, count(*) FILTER (record_no > 1) AS n_records,
       if(status = 'ok', count(*) FILTER (len(fields) IS DISTINCT FROM width), NULL) AS n_malformed
FROM checked LEFT JOIN split USING (file_id)
GROUP BY file_id, dataset, status, record_end
