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
spending AS (
    SELECT missing FROM gaps
    WHERE NOT list_has_any([y1995, y2000, y2005, y2009, y2010, y2011], ['inf', '-inf']::DOUBLE[])
),
usable AS (
    SELECT broad_impact FROM impact_rankings
    WHERE isfinite(score + quality_of_education + alumni_employment + quality_of_faculty
                   + publications + influence + citations + patents + year)
),
awards AS (SELECT ns FROM award_rankings WHERE university_name IS NOT NULL AND award IS NOT NULL)
SELECT 'school_profiles' AS dataset, count(*) AS rows_in, count(subjects_offered) AS rows_out,
       if(count(stats_female_male_ratio) > 0,
          count(subjects_offered) FILTER (stats_female_male_ratio IS NULL), 0) AS cells_filled
FROM school_profiles
UNION ALL
SELECT 'impact_rankings', count(*), count(*),
       (SELECT if(count(broad_impact) > 0, count(*) - count(broad_impact), 0) FROM usable)
FROM impact_rankings
UNION ALL
SELECT 'expenditure', count(*), count(*),
       (SELECT if(bool_or(len(missing) = 0),
                  count(*) FILTER (missing IN (['y1995'], ['y2000'], ['y2010'], ['y2011'])), 0)
        FROM spending)
FROM expenditure
UNION ALL
SELECT 'attainment', count(*), count(*), 0 FROM attainment
UNION ALL
SELECT 'school_countries', count(*), count(*), 0 FROM school_countries
UNION ALL
SELECT 'award_rankings', (SELECT count(*) FROM award_rankings), count(*),
       if(bool_or(isfinite(ns)), count(*) FILTER (ns IS NULL OR isnan(ns)), 0)
FROM awards
UNION ALL
SELECT 'teaching_rankings', count(*), count(*), count(*) - count(female_male_ratio)
FROM teaching_rankings
