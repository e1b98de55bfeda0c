WITH entries (ranking, school, year, points) AS (
    SELECT 'award', university_name, year, total_score FROM award_rankings
    UNION ALL
    SELECT 'impact', institution, year, score FROM impact_rankings
    UNION ALL
    SELECT 'teaching', university_name, year, total_score FROM teaching_rankings
),
best AS (
    SELECT ranking, lower(trim(school, ' ')) AS school_key, year, max(points) AS score
    FROM entries
    WHERE school_key <> '' AND year IS NOT NULL AND isfinite(points)
    GROUP BY ranking, school_key, year
),
placed AS (
    SELECT *, (rank() OVER upwards - 1 + count(*) OVER tied / 2) / count(*) OVER edition AS share
    FROM best
    WINDOW edition AS (PARTITION BY ranking, year),
           upwards AS (PARTITION BY ranking, year ORDER BY score),
           tied AS (PARTITION BY ranking, year, score)
),
combined AS (
    SELECT school_key, year, max(share) FILTER (ranking = 'award') AS award_percentile,
           max(share) FILTER (ranking = 'impact') AS impact_percentile,
           max(share) FILTER (ranking = 'teaching') AS teaching_percentile,
           count(*)::INTEGER AS n_rankings,
           (coalesce(award_percentile, 0) + coalesce(impact_percentile, 0)
               + coalesce(teaching_percentile, 0)) / n_rankings AS mean_percentile,
           max(share) - min(share) AS disagreement
    FROM placed
    GROUP BY school_key, year
    HAVING n_rankings >= 2
)
SELECT *, rank() OVER (PARTITION BY year ORDER BY mean_percentile DESC) AS consensus_rank
FROM combined
