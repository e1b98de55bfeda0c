WITH gaps AS (
    SELECT *, list_filter([
        if(country IS NULL, 'country', NULL),
        if(institute_type IS NULL, 'institute_type', NULL),
        if(direct_expenditure_type IS NULL, 'direct_expenditure_type', NULL),
        if(y1995 IS NULL OR isnan(y1995), 'y1995', NULL),
        if(y2000 IS NULL OR isnan(y2000), 'y2000', NULL),
        if(y2005 IS NULL OR isnan(y2005), 'y2005', NULL),
        if(y2009 IS NULL OR isnan(y2009), 'y2009', NULL),
        if(y2010 IS NULL OR isnan(y2010), 'y2010', NULL),
        if(y2011 IS NULL OR isnan(y2011), 'y2011', NULL)
    ], lambda name: name IS NOT NULL) AS missing
    FROM expenditure
)
SELECT n_gaps::INTEGER AS n_gaps, count(record_id) AS n_rows,
       count(record_id) / (SELECT nullif(count(*), 0) FROM expenditure) AS row_share
FROM range(10) AS possible (n_gaps)
LEFT JOIN gaps ON len(missing) = n_gaps
GROUP BY n_gaps
