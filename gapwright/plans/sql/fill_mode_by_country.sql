WITH profiles AS (
    SELECT university_name, country,
           if(trim(stats_female_male_ratio, ' ') <> '', stats_female_male_ratio, NULL) AS given
    FROM school_profiles
),
national AS (
    SELECT country, given AS national_mode
    FROM profiles
    WHERE given IS NOT NULL
    GROUP BY country, given
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, given) = 1
),
overall AS (
    SELECT given FROM profiles WHERE given IS NOT NULL
    GROUP BY given ORDER BY count(*) DESC, given LIMIT 1
)
SELECT university_name, country,
       coalesce(given, national_mode, (FROM overall), 'Not Available') AS stats_female_male_ratio,
       CASE
           WHEN given IS NOT NULL THEN 'given'
           WHEN national_mode IS NOT NULL THEN 'country'
           WHEN EXISTS (FROM overall) THEN 'overall'
           ELSE 'constant'
       END AS filled_from
FROM profiles LEFT JOIN national USING (country)
