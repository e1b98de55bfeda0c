WITH cells AS (
    SELECT received_at, column_name, cell IS NULL OR cell = '' AS is_missing
    FROM impact_rankings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (institution, country))
    UNION ALL
    SELECT received_at, column_name, cell IS NULL OR isnan(cell)
    FROM impact_rankings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        quality_of_education, alumni_employment, quality_of_faculty, publications, influence,
        citations, broad_impact, patents, score, year
    ))
)
SELECT received_at::DATE AS arrival_day, column_name, count(*) AS n_rows,
       count(*) FILTER (is_missing) AS n_missing
FROM cells
GROUP BY arrival_day, column_name
