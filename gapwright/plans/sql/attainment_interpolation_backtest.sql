WITH points AS (
    SELECT record_id, series_name, {'x': heading[2:]::INTEGER, 'y': figure} AS own
    FROM (UNPIVOT attainment ON COLUMNS('^y[0-9]+$') INTO NAME heading VALUE figure)
    WHERE isfinite(figure)
),
neighbours AS (
    SELECT series_name, own, lag(own) OVER by_year AS earlier, lead(own) OVER by_year AS later
    FROM points
    WINDOW by_year AS (PARTITION BY record_id ORDER BY own.x)
),
errors AS (
    SELECT series_name, earlier.y - own.y AS carried,
           earlier.y + (later.y - earlier.y) * ((own.x - earlier.x) / (later.x - earlier.x)) - own.y
               AS line
    FROM neighbours
    WHERE earlier IS NOT NULL AND later IS NOT NULL
)
SELECT series_name, count(*) AS n_test, count(*) FILTER (abs(line) < abs(carried)) AS n_line_nearer,
       avg(abs(line)) AS line_mae, sqrt(avg(line * line)) AS line_rmse,
       avg(abs(carried)) AS carried_mae, sqrt(avg(carried * carried)) AS carried_rmse
FROM errors
GROUP BY series_name
