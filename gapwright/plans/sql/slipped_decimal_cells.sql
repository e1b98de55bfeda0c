WITH cells AS (
    SELECT 'expenditure' AS dataset, record_id, heading, figure
    FROM (UNPIVOT expenditure ON COLUMNS('^y[0-9]+$') INTO NAME heading VALUE figure)
    UNION ALL
    SELECT 'attainment', record_id, heading, figure
    FROM (UNPIVOT attainment ON COLUMNS('^y[0-9]+$') INTO NAME heading VALUE figure)
)
SELECT dataset, record_id, heading[2:]::INTEGER AS year, figure,
       quantile_disc(figure, 0.5) OVER own_row AS row_median,
       figure / pow(10, round(log10(figure / row_median))) AS suggestion
FROM cells
WHERE isfinite(figure) AND figure > 0
WINDOW own_row AS (PARTITION BY dataset, record_id)
QUALIFY count(*) OVER own_row >= 3 AND (figure >= 5 * row_median OR 5 * figure <= row_median)
