WITH revisions AS (
    SELECT * REPLACE (trim(country, ' ') AS country, trim(institute_type, ' ') AS institute_type,
                      trim(direct_expenditure_type, ' ') AS direct_expenditure_type)
    FROM expenditure_revisions
    WHERE country || institute_type || direct_expenditure_type IS NOT NULL
      AND year IN (1995, 2000, 2005, 2009, 2010, 2011)
)
SELECT country, institute_type, direct_expenditure_type, year,
       revision_id, origin, amount, issued_at,
       count(DISTINCT revision_id) OVER cell AS n_revisions
FROM revisions
WINDOW cell AS (PARTITION BY country, institute_type, direct_expenditure_type, year)
QUALIFY row_number() OVER (cell ORDER BY issued_at DESC, revision_id DESC) = 1
