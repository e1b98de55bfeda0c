WITH usual AS (
    SELECT female_male_ratio AS ratio
    FROM teaching_rankings
    GROUP BY ratio ORDER BY count(*) DESC, ratio NULLS LAST LIMIT 1
)
SELECT * REPLACE (coalesce(female_male_ratio, (FROM usual), 'Not Available') AS female_male_ratio)
FROM teaching_rankings
