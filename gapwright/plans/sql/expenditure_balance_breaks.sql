WITH cells AS (
    FROM expenditure UNPIVOT INCLUDE NULLS (figure FOR heading IN (COLUMNS('^y[0-9]+$')))
),
agreed AS (
    SELECT trim(country, ' ') AS land, trim(institute_type, ' ') AS stage,
           trim(direct_expenditure_type, ' ') AS payer, heading, min(figure) AS amount
    FROM cells
    WHERE isfinite(figure) AND country IS NOT NULL AND institute_type IS NOT NULL
    GROUP BY ALL
    HAVING min(figure) = max(figure)
),
budgets AS (
    SELECT land, stage, heading, max(amount) FILTER (payer = 'State') AS state,
           max(amount) FILTER (payer = 'Household') AS household,
           max(amount) FILTER (payer = 'Combined') AS combined
    FROM agreed
    GROUP BY ALL
)
SELECT land AS country, stage AS institute_type, heading[2:]::INTEGER AS year,
       state, household, combined, round(combined - state - household, 9) AS imbalance
FROM budgets
WHERE abs(combined - state - household) > 0.15
