WITH cells AS (
    FROM impact_rankings UNPIVOT INCLUDE NULLS (figure FOR column_name IN (
        quality_of_education, alumni_employment, quality_of_faculty, publications, influence,
        citations, broad_impact, patents, score
    ))
)
SELECT year, column_name, count(*) AS n_rows,
       count(*) FILTER (figure IS NULL OR isnan(figure)) AS n_missing,
       n_missing / n_rows AS missing_share,
       CASE n_missing WHEN 0 THEN 'full' WHEN n_rows THEN 'absent' ELSE 'partial' END AS coverage
FROM cells
GROUP BY year, column_name
