WITH alias_pairs AS (
    SELECT lower(trim(alias_name, ' ')) AS alias_key, lower(trim(country, ' ')) AS target
    FROM country_aliases
    WHERE alias_key <> '' AND target <> ''
),
aliases AS (SELECT alias_key, min(target) AS target FROM alias_pairs GROUP BY alias_key),
cells AS (
    SELECT * EXCLUDE (heading), heading[2:]::INTEGER AS year
    FROM (UNPIVOT expenditure ON COLUMNS('^y[0-9]+$') INTO NAME heading VALUE figure)
    WHERE isfinite(figure)
),
spending AS (
    SELECT coalesce(target, lower(trim(country, ' '))) AS country_key, year,
           trim(institute_type, ' ') AS level, trim(direct_expenditure_type, ' ') AS payer,
           avg(figure) AS x
    FROM cells LEFT JOIN aliases ON alias_key = lower(trim(country, ' '))
    WHERE country_key <> '' AND level IS NOT NULL AND payer IS NOT NULL
    GROUP BY ALL
),
scores AS (
    SELECT coalesce(target, lower(trim(country, ' '))) AS country_key, year, avg(score) AS y
    FROM impact_rankings LEFT JOIN aliases ON alias_key = lower(trim(country, ' '))
    WHERE isfinite(score)
    GROUP BY ALL
)
SELECT level AS institute_type, payer AS direct_expenditure_type, spending.year,
       scores.year AS edition, scores.year - spending.year AS lag_years, count(*) AS n_countries,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM spending JOIN scores USING (country_key)
WHERE scores.year >= spending.year
GROUP BY level, payer, spending.year, scores.year
