WITH cells AS (
    SELECT * EXCLUDE (heading), heading[2:]::INTEGER AS year
    FROM (UNPIVOT attainment ON COLUMNS('^y[0-9]+$') INTO NAME heading VALUE figure)
    WHERE isfinite(figure)
),
points AS (
    SELECT lower(trim(country_name, ' ')) AS country_key, series_name, year, avg(figure) AS level
    FROM cells
    WHERE country_key <> '' AND series_name IS NOT NULL
    GROUP BY ALL
)
SELECT country_key, series_name, count(*)::INTEGER AS n_years, min(year) AS first_year,
       max(year) AS last_year, arg_min(level, year) AS first_figure,
       arg_max(level, year) AS last_figure, regr_slope(level, year) AS slope
FROM points
GROUP BY country_key, series_name
HAVING count(*) >= 2
