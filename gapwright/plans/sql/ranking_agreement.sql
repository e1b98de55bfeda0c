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
shared AS (
    SELECT year, a.ranking AS ranking_a, b.ranking AS ranking_b, a.score AS x, b.score AS y,
           (rank() OVER by_a + count(*) OVER by_a) / 2 AS x_rank,
           (rank() OVER by_b + count(*) OVER by_b) / 2 AS y_rank
    FROM best AS a JOIN best AS b USING (school_key, year)
    WHERE a.ranking < b.ranking
    WINDOW by_a AS (PARTITION BY year, a.ranking, b.ranking ORDER BY a.score),
           by_b AS (PARTITION BY year, a.ranking, b.ranking ORDER BY b.score)
)
SELECT year, ranking_a, ranking_b, count(*) AS n_schools,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM shared
GROUP BY year, ranking_a, ranking_b
