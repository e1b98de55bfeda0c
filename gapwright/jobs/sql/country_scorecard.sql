WITH alias_pairs AS (
    SELECT lower(trim(alias_name, ' ')) AS alias_key, lower(trim(country, ' ')) AS target
    FROM country_aliases
    WHERE alias_key <> '' AND target <> ''
),
aliases AS (SELECT alias_key, min(target) AS target FROM alias_pairs GROUP BY alias_key),
facts AS (
    SELECT country, nullif(lower(trim(school_name, ' ')), '') AS school FROM school_countries
    UNION ALL BY NAME
    SELECT country, if(isfinite(score), year, NULL) AS scored_year, score FROM impact_rankings
    UNION ALL BY NAME
    SELECT country, if(trim(institute_type, ' ') = 'Tertiary Level'
                       AND trim(direct_expenditure_type, ' ') = 'Combined', y2011, NULL) AS spending
    FROM expenditure
    UNION ALL BY NAME
    SELECT country_name AS country,
           if(series_name = 'Share with a degree, adults, all', y2010, NULL) AS degrees
    FROM attainment
),
resolved AS (
    SELECT *, coalesce(target, lower(trim(country, ' '))) AS country_key,
           max(scored_year) OVER (PARTITION BY country_key) AS latest_year
    FROM facts LEFT JOIN aliases ON alias_key = lower(trim(country, ' '))
    WHERE country_key <> ''
)
SELECT country_key, count(DISTINCT school) AS n_schools, latest_year,
       avg(score) FILTER (scored_year = latest_year) AS mean_score,
       avg(spending) FILTER (isfinite(spending)) AS tertiary_spending,
       avg(degrees) FILTER (isfinite(degrees)) AS degree_share
FROM resolved
GROUP BY country_key, latest_year
