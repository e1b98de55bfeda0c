WITH ranked AS (
    SELECT lower(trim(institution, ' ')) AS school_key, year, max(score) AS best,
           rank() OVER (PARTITION BY year ORDER BY max(score) DESC) AS edition_rank
    FROM impact_rankings
    WHERE school_key <> '' AND year IS NOT NULL AND isfinite(score)
    GROUP BY school_key, year
)
SELECT school_key, year, best AS score, edition_rank, lag(year) OVER history AS previous_year,
       lag(edition_rank) OVER history - edition_rank AS places_gained,
       best - lag(best) OVER history AS score_change
FROM ranked
WINDOW history AS (PARTITION BY school_key ORDER BY year)
