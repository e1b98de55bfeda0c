SELECT record_id, country, year, score,
       rank() OVER (ORDER BY score DESC) AS overall_rank,
       rank() OVER (PARTITION BY year ORDER BY score DESC) AS edition_rank,
       if(country IS NULL, NULL, rank() OVER (PARTITION BY year, country ORDER BY score DESC))
           AS national_rank
FROM impact_rankings
WHERE year IS NOT NULL AND isfinite(score)
