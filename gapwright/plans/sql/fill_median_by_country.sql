WITH medians AS (
    SELECT record_id, country, broad_impact::DOUBLE AS given,
           median(broad_impact::DOUBLE) FILTER (country IS NOT NULL)
               OVER (PARTITION BY country) AS national_median,
           median(broad_impact::DOUBLE) OVER () AS overall_median
    FROM impact_rankings
)
SELECT record_id, country, coalesce(given, national_median, overall_median) AS broad_impact,
       CASE
           WHEN given IS NOT NULL THEN 'given'
           WHEN national_median IS NOT NULL THEN 'country'
           WHEN overall_median IS NOT NULL THEN 'overall'
           ELSE 'none'
       END AS filled_from
FROM medians
