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
leaders AS (FROM best QUALIFY rank() OVER (PARTITION BY ranking, year ORDER BY score DESC) <= 100),
lists AS (SELECT ranking, year, list(school_key) AS schools FROM leaders GROUP BY ranking, year)
SELECT year, a.ranking AS ranking_a, b.ranking AS ranking_b,
       len(a.schools) AS n_a, len(b.schools) AS n_b,
       len(list_intersect(a.schools, b.schools)) AS n_both, n_both / (n_a + n_b - n_both) AS overlap
FROM lists AS a JOIN lists AS b USING (year)
WHERE a.ranking < b.ranking
