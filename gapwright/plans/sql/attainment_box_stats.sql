WITH cells AS (
    SELECT * EXCLUDE (heading), heading[2:]::INTEGER AS year
    FROM (UNPIVOT attainment ON COLUMNS('^y[0-9]+$') INTO NAME heading VALUE figure)
    WHERE isfinite(figure)
),
boxes AS (
    SELECT year, count(figure) AS n_values, quantile_cont(figure, 0.25) AS q1,
           quantile_cont(figure, 0.5) AS median, quantile_cont(figure, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM unnest([1985, 1990, 1995]) AS years (year) LEFT JOIN cells USING (year)
    GROUP BY year
)
SELECT year, n_values, q1, median, q3,
       least(min(figure) FILTER (figure >= lower_fence), q1) AS whisker_low,
       greatest(max(figure) FILTER (figure <= upper_fence), q3) AS whisker_high,
       count(*) FILTER (figure < lower_fence) AS n_below,
       count(*) FILTER (figure > upper_fence) AS n_above
FROM boxes LEFT JOIN cells USING (year)
GROUP BY year, n_values, q1, median, q3
