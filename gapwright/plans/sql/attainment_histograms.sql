WITH cells AS (
    SELECT * EXCLUDE (heading), heading[2:]::INTEGER AS year
    FROM (UNPIVOT attainment ON COLUMNS('^y[0-9]+$') INTO NAME heading VALUE figure)
    WHERE isfinite(figure)
),
ranges AS (
    SELECT year, min(figure) AS lo, max(figure) AS hi, (hi - lo) / 20 AS width
    FROM cells
    GROUP BY year
),
bins AS (SELECT *, unnest(range(if(lo = hi, 1, 20)))::INTEGER AS bin FROM ranges),
placed AS (
    SELECT year, figure, if(lo = hi, 0, least(floor((figure - lo) / width), 19))::INTEGER AS bin
    FROM cells JOIN ranges USING (year)
)
SELECT year, bin, lo + bin * width AS lower_edge,
       if(bin = 19, hi, lo + (bin + 1) * width) AS upper_edge, count(figure) AS n_values
FROM bins LEFT JOIN placed USING (year, bin)
GROUP BY year, bin, lo, hi, width
