WITH cells AS (
    SELECT * EXCLUDE (heading), heading[2:]::INTEGER AS year
    FROM (UNPIVOT expenditure ON COLUMNS('^y[0-9]+$') INTO NAME heading VALUE figure)
    WHERE isfinite(figure)
)
SELECT record_id, country, institute_type, direct_expenditure_type, year, figure AS amount,
       lag(year) OVER history AS previous_year, figure - lag(figure) OVER history AS amount_change,
       amount_change / (year - previous_year) AS change_per_year,
       amount_change / nullif(lag(figure) OVER history, 0) AS relative_change
FROM cells
WINDOW history AS (PARTITION BY record_id ORDER BY year)
