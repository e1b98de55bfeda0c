WITH copies AS (
    SELECT 'school_profiles' AS dataset, n
    FROM (SELECT *, count(*) AS n FROM school_profiles GROUP BY ALL)
    UNION ALL
    SELECT 'impact_rankings', n
    FROM (SELECT * EXCLUDE (record_id, received_at), count(*) AS n
          FROM impact_rankings GROUP BY ALL)
    UNION ALL
    SELECT 'expenditure', n
    FROM (SELECT * EXCLUDE (record_id), count(*) AS n FROM expenditure GROUP BY ALL)
    UNION ALL
    SELECT 'attainment', n
    FROM (SELECT * EXCLUDE (record_id), count(*) AS n FROM attainment GROUP BY ALL)
    UNION ALL
    SELECT 'school_countries', n
    FROM (SELECT *, count(*) AS n FROM school_countries GROUP BY ALL)
    UNION ALL
    SELECT 'award_rankings', n
    FROM (SELECT * EXCLUDE (record_id, received_at), count(*) AS n
          FROM award_rankings GROUP BY ALL)
    UNION ALL
    SELECT 'teaching_rankings', n
    FROM (SELECT *, count(*) AS n FROM teaching_rankings GROUP BY ALL)
)
SELECT dataset, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n - 1), 0)::BIGINT AS n_surplus,
       coalesce(max(n), 0) AS max_copies
FROM unnest(['school_profiles', 'impact_rankings', 'expenditure', 'attainment', 'school_countries',
             'award_rankings', 'teaching_rankings']) AS listed (dataset)
LEFT JOIN copies USING (dataset)
GROUP BY dataset
