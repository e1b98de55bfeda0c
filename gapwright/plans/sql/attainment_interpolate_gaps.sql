WITH cells AS (
    SELECT record_id, heading[2:]::INTEGER AS year,
           if(isfinite(cell), {'x': year, 'y': cell}, NULL) AS known
    FROM attainment UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^y[0-9]+$')))
),
neighbours AS (
    SELECT *, max(known) OVER (PARTITION BY record_id ORDER BY year) AS earlier,
           min(known) OVER (PARTITION BY record_id ORDER BY year DESC) AS later
    FROM cells
)
SELECT record_id, year,
       coalesce(known.y,
                earlier.y + (later.y - earlier.y) * ((year - earlier.x) / (later.x - earlier.x)))
           AS figure,
       known IS NULL AS interpolated
FROM neighbours
WHERE earlier IS NOT NULL AND later IS NOT NULL
