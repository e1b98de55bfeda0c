WITH cells AS (
    FROM impact_rankings UNPIVOT INCLUDE NULLS (figure FOR column_name IN (
        quality_of_education, alumni_employment, quality_of_faculty, publications, influence,
        citations, broad_impact, patents, score
    ))
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min_value, max(x) AS max_value
FROM (SELECT column_name, if(isfinite(figure), figure, NULL) AS x FROM cells)
GROUP BY column_name
