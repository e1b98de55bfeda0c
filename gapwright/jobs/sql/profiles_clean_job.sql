WITH usual AS (
    SELECT stats_female_male_ratio AS ratio
    FROM school_profiles
    WHERE ratio IS NOT NULL
    GROUP BY ratio ORDER BY count(*) DESC, ratio LIMIT 1
)
SELECT * REPLACE (coalesce(stats_female_male_ratio, (FROM usual)) AS stats_female_male_ratio)
FROM school_profiles
WHERE subjects_offered IS NOT NULL
