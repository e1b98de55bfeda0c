WITH cells AS (
    SELECT *, if(count(positive) OVER own_row >= 3,
                 quantile_disc(positive, 0.5) OVER own_row, NULL) AS typical
    FROM (
        SELECT *, if(isfinite(figure) AND figure > 0, figure, NULL) AS positive
        FROM expenditure UNPIVOT INCLUDE NULLS (figure FOR heading IN (COLUMNS('^y[0-9]+$')))
    )
    WINDOW own_row AS (PARTITION BY record_id)
),
agreed AS (
    SELECT trim(country, ' ') AS land, trim(institute_type, ' ') AS stage,
           trim(direct_expenditure_type, ' ') AS payer, heading, min(figure) AS amount
    FROM cells
    WHERE isfinite(figure) AND country IS NOT NULL AND institute_type IS NOT NULL
      AND (positive >= 5 * typical OR 5 * positive <= typical) IS NOT TRUE
    GROUP BY ALL
    HAVING min(figure) = max(figure)
),
budgets AS (
    SELECT land, stage, heading, max(amount) FILTER (payer = 'State') AS state,
           max(amount) FILTER (payer = 'Household') AS household,
           max(amount) FILTER (payer = 'Combined') AS combined
    FROM agreed
    GROUP BY ALL
),
offered AS (
    SELECT cells.*,
           CASE trim(direct_expenditure_type, ' ')
               WHEN 'State' THEN combined - household
               WHEN 'Household' THEN combined - state
               WHEN 'Combined' THEN state + household
           END AS deduced,
           round(deduced, 9) AS rounded,
           rounded > 0 AND (rounded >= 5 * typical OR 5 * rounded <= typical) AS is_far,
           coalesce((figure IS NULL OR isnan(figure)) AND deduced >= 0, false)
               AND is_far IS NOT TRUE AS is_filled
    FROM cells
    LEFT JOIN budgets ON land = trim(country, ' ') AND stage = trim(institute_type, ' ')
                     AND budgets.heading = cells.heading
),
filled AS (
    SELECT record_id, country, institute_type, direct_expenditure_type, heading,
           if(is_filled, round(deduced, 9), figure) AS result,
           (count(*) FILTER (is_filled) OVER (PARTITION BY record_id))::INTEGER AS n_filled
    FROM offered
)
SELECT * EXCLUDE (n_filled), n_filled
FROM filled
PIVOT (first(result) FOR heading IN ('y1995', 'y2000', 'y2005', 'y2009', 'y2010', 'y2011'))
