WITH entries (ranking, school, year, points) AS (
    SELECT 'impact', institution, year, score FROM impact_rankings
    UNION ALL
    SELECT 'teaching', university_name, year, total_score FROM teaching_rankings
),
best AS (
    SELECT ranking, lower(trim(school, ' ')) AS school_key, year, max(points) AS score
    FROM entries
    WHERE school_key <> '' AND year IS NOT NULL AND isfinite(points)
    GROUP BY ranking, school_key, year
)
SELECT school_key, year, a.score AS impact_score, b.score AS teaching_score,
       rank() OVER (PARTITION BY year ORDER BY a.score DESC) AS impact_rank,
       rank() OVER (PARTITION BY year ORDER BY b.score DESC) AS teaching_rank,
       impact_rank - teaching_rank AS rank_gap
FROM best AS a JOIN best AS b USING (school_key, year)
WHERE a.ranking = 'impact' AND b.ranking = 'teaching'
