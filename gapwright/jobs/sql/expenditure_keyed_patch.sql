WITH offers AS (
    SELECT [trim(country, ' '), trim(institute_type, ' '), trim(direct_expenditure_type, ' ')]
               AS series,
           'y' || year AS heading,
           list_position(['ministry', 'survey', 'estimate'], origin) AS trust,
           min(amount) AS offered
    FROM expenditure_revisions
    WHERE isfinite(amount) AND trust IS NOT NULL AND list_count(series) = 3
    GROUP BY series, heading, trust
    HAVING count(DISTINCT amount) = 1
),
chosen AS (SELECT series, heading, arg_min(offered, trust) AS offer FROM offers GROUP BY ALL),
cells AS (
    SELECT *, figure IS NULL OR isnan(figure) AS is_gap,
           [trim(country, ' '), trim(institute_type, ' '), trim(direct_expenditure_type, ' ')]
               AS series
    FROM expenditure UNPIVOT INCLUDE NULLS (figure FOR heading IN (COLUMNS('^y[0-9]+$')))
),
patched AS (
    SELECT record_id, country, institute_type, direct_expenditure_type, heading,
           if(is_gap, coalesce(offer, figure), figure) AS result,
           (count(offer) FILTER (is_gap) OVER (PARTITION BY record_id))::INTEGER AS n_patched
    FROM cells LEFT JOIN chosen USING (series, heading)
)
SELECT * EXCLUDE (n_patched), n_patched
FROM patched
PIVOT (first(result) FOR heading IN ('y1995', 'y2000', 'y2005', 'y2009', 'y2010', 'y2011'))
