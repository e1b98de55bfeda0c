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
),
cells AS (SELECT unnest(missing) AS heading, len(missing) AS n_in_row FROM gaps)
SELECT year, count(heading) AS n_gaps,
       count(*) FILTER (n_in_row = 1 AND year NOT IN (2005, 2009)) AS n_repairable,
       count(*) FILTER (n_in_row = 1 AND year IN (2005, 2009)) AS n_not_modelled,
       count(*) FILTER (n_in_row > 1) AS n_several_gaps
FROM unnest([1995, 2000, 2005, 2009, 2010, 2011]) AS years (year)
LEFT JOIN cells ON heading = 'y' || year
GROUP BY year
