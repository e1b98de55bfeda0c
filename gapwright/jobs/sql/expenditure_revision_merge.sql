WITH revisions AS (
    SELECT * REPLACE (trim(country, ' ') AS country, trim(institute_type, ' ') AS institute_type,
                      trim(direct_expenditure_type, ' ') AS direct_expenditure_type)
    FROM expenditure_revisions
    WHERE country || institute_type || direct_expenditure_type IS NOT NULL
      AND year IN (1995, 2000, 2005, 2009, 2010, 2011)
),
newest AS (
    FROM revisions
    QUALIFY row_number() OVER (PARTITION BY country, institute_type, direct_expenditure_type, year
                               ORDER BY issued_at DESC, revision_id DESC) = 1
),
revised AS (
    SELECT country, institute_type, direct_expenditure_type,
           map(list(year), list(amount)) AS amounts
    FROM newest
    GROUP BY ALL
),
keyed AS (
    SELECT * REPLACE (trim(country, ' ') AS country, trim(institute_type, ' ') AS institute_type,
                      trim(direct_expenditure_type, ' ') AS direct_expenditure_type)
    FROM expenditure
    WHERE country || institute_type || direct_expenditure_type IS NOT NULL
),
base AS (
    FROM keyed
    QUALIFY row_number() OVER (PARTITION BY country, institute_type, direct_expenditure_type
                               ORDER BY record_id DESC) = 1
)
SELECT country, institute_type, direct_expenditure_type,
       if(map_contains(amounts, 1995), amounts[1995], y1995) AS y1995,
       if(map_contains(amounts, 2000), amounts[2000], y2000) AS y2000,
       if(map_contains(amounts, 2005), amounts[2005], y2005) AS y2005,
       if(map_contains(amounts, 2009), amounts[2009], y2009) AS y2009,
       if(map_contains(amounts, 2010), amounts[2010], y2010) AS y2010,
       if(map_contains(amounts, 2011), amounts[2011], y2011) AS y2011,
       CASE WHEN record_id IS NULL THEN 'inserted'
            WHEN amounts IS NULL THEN 'kept' ELSE 'revised' END
           AS outcome
FROM base FULL JOIN revised USING (country, institute_type, direct_expenditure_type)
