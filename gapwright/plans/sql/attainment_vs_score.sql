WITH alias_pairs AS (
    SELECT lower(trim(alias_name, ' ')) AS alias_key, lower(trim(country, ' ')) AS target
    FROM country_aliases
    WHERE alias_key <> '' AND target <> ''
),
aliases AS (SELECT alias_key, min(target) AS target FROM alias_pairs GROUP BY alias_key),
cells AS (
    SELECT * EXCLUDE (heading), heading[2:]::INTEGER AS year
    FROM (UNPIVOT attainment ON COLUMNS('^y[0-9]+$') INTO NAME heading VALUE figure)
    WHERE isfinite(figure)
),
figures AS (
    SELECT coalesce(target, lower(trim(country_name, ' '))) AS country_key, series_name,
           year AS reported, avg(figure) AS level
    FROM cells LEFT JOIN aliases ON alias_key = lower(trim(country_name, ' '))
    WHERE country_key <> '' AND series_name IS NOT NULL
    GROUP BY ALL
),
scores AS (
    SELECT coalesce(target, lower(trim(country, ' '))) AS country_key, year, avg(total_score) AS y
    FROM teaching_rankings LEFT JOIN aliases ON alias_key = lower(trim(country, ' '))
    WHERE isfinite(total_score)
    GROUP BY ALL
),
pairs AS (
    SELECT country_key, series_name, year, y, arg_max(level, reported) AS x
    FROM figures JOIN scores USING (country_key)
    WHERE reported <= year
    GROUP BY ALL
)
SELECT series_name, year, count(*) AS n_countries,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY series_name, year
