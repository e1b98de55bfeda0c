WITH keys (dataset, key_columns, parts) AS (
    SELECT 'expenditure', 'country',
           [country]
    FROM expenditure
    UNION ALL
    SELECT 'expenditure', 'country,institute_type,direct_expenditure_type',
           [country, institute_type, direct_expenditure_type]
    FROM expenditure
    UNION ALL
    SELECT 'attainment', 'country_name,series_name',
           [country_name, series_name]
    FROM attainment
    UNION ALL
    SELECT 'school_countries', 'school_name',
           [school_name]
    FROM school_countries
    UNION ALL
    SELECT 'impact_rankings', 'institution,year',
           [institution, year::VARCHAR]
    FROM impact_rankings
),
sizes AS (
    SELECT dataset, key_columns, list_count(parts) = len(parts) AS is_whole, count(*) AS n
    FROM keys
    GROUP BY dataset, key_columns, parts
)
SELECT dataset, key_columns, sum(if(is_whole, 0, n))::BIGINT AS n_null_key_rows,
       count(*) FILTER (is_whole) AS n_keys,
       count(*) FILTER (is_whole AND n > 1) AS n_repeated_keys,
       max(if(is_whole, n, 0)) AS max_rows_per_key,
       sum(if(is_whole, n * n, 0))::BIGINT AS self_match_rows
FROM sizes
GROUP BY dataset, key_columns
