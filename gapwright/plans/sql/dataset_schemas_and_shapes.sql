WITH described AS (
    SELECT 'school_profiles' AS dataset, (row_number() OVER ())::INTEGER AS column_no, column_name,
           column_type, (SELECT count(*) FROM school_profiles) AS n_rows
    FROM (DESCRIBE school_profiles)
    UNION ALL
    SELECT 'impact_rankings' AS dataset, (row_number() OVER ())::INTEGER AS column_no, column_name,
           column_type, (SELECT count(*) FROM impact_rankings) AS n_rows
    FROM (DESCRIBE impact_rankings)
    UNION ALL
    SELECT 'expenditure' AS dataset, (row_number() OVER ())::INTEGER AS column_no, column_name,
           column_type, (SELECT count(*) FROM expenditure) AS n_rows
    FROM (DESCRIBE expenditure)
    UNION ALL
    SELECT 'attainment' AS dataset, (row_number() OVER ())::INTEGER AS column_no, column_name,
           column_type, (SELECT count(*) FROM attainment) AS n_rows
    FROM (DESCRIBE attainment)
    UNION ALL
    SELECT 'school_countries' AS dataset, (row_number() OVER ())::INTEGER AS column_no, column_name,
           column_type, (SELECT count(*) FROM school_countries) AS n_rows
    FROM (DESCRIBE school_countries)
    UNION ALL
    SELECT 'award_rankings' AS dataset, (row_number() OVER ())::INTEGER AS column_no, column_name,
           column_type, (SELECT count(*) FROM award_rankings) AS n_rows
    FROM (DESCRIBE award_rankings)
    UNION ALL
    SELECT 'teaching_rankings', (row_number() OVER ())::INTEGER AS column_no, column_name,
           column_type, (SELECT count(*) FROM teaching_rankings) AS n_rows
    FROM (DESCRIBE teaching_rankings)
)
SELECT dataset, column_no, column_name,
       CASE column_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(column_type)
       END AS data_type,
       n_rows, (count(*) OVER (PARTITION BY dataset))::INTEGER AS n_columns
FROM described
