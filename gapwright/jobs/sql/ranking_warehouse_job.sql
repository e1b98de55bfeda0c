WITH entries AS (
    SELECT 'impact_rankings' AS ranking, institution AS school, year, score FROM impact_rankings
    UNION ALL SELECT 'award_rankings', university_name, year, total_score FROM award_rankings
    UNION ALL SELECT 'teaching_rankings', university_name, year, total_score FROM teaching_rankings
),
facts AS (
    SELECT ranking, lower(trim(school, ' ')) AS school_key, year,
           max(score) FILTER (isfinite(score)) AS best
    FROM entries WHERE trim(school, ' ') <> '' AND year IS NOT NULL GROUP BY ALL
),
votes AS (
    SELECT lower(trim(school_name, ' ')) AS school_key, lower(trim(country, ' ')) AS country_key,
           count(*) AS n
    FROM school_countries WHERE trim(country, ' ') <> '' GROUP BY ALL
),
homes AS (
    FROM votes QUALIFY row_number() OVER (PARTITION BY school_key ORDER BY n DESC, country_key) = 1
)
SELECT ranking, ['country_year', 'country', 'year', 'all'][grouping(country_key, year) + 1] AS grain,
       country_key, year, count(*) AS n_facts, count(best) AS n_scored,
       count(DISTINCT school_key) AS n_schools, avg(best) AS mean_score, max(best) AS best_score
FROM facts LEFT JOIN homes USING (school_key)
GROUP BY ranking, CUBE (country_key, year)
