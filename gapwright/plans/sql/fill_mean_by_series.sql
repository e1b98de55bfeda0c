WITH cells AS (
    SELECT *, figure IS NULL OR isnan(figure) AS is_gap,
           avg(figure) FILTER (isfinite(figure) AND series_name IS NOT NULL)
               OVER (PARTITION BY series_name, heading) AS series_mean
    FROM attainment UNPIVOT INCLUDE NULLS (figure FOR heading IN (COLUMNS('^y[0-9]+$')))
),
filled AS (
    SELECT record_id, country_name, series_name, heading, if(is_gap, series_mean, figure) AS result,
           (count(series_mean) FILTER (is_gap) OVER (PARTITION BY record_id))::INTEGER AS n_filled
    FROM cells
)
SELECT * EXCLUDE (n_filled), n_filled
FROM filled PIVOT (first(result) FOR heading IN (
    'y1985', 'y1986', 'y1987', 'y1990', 'y1991', 'y1992', 'y1993', 'y1995', 'y1996', 'y1997',
    'y1998', 'y1999', 'y2000', 'y2001', 'y2002', 'y2003', 'y2004', 'y2005', 'y2006', 'y2007',
    'y2008', 'y2009', 'y2010', 'y2011', 'y2012', 'y2013', 'y2015'
))
