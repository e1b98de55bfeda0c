WITH votes AS (
    SELECT lower(trim(school_name, ' ')) AS school_key, trim(country, ' ') AS listed, count(*) AS n
    FROM school_countries
    WHERE school_key <> '' AND listed <> ''
    GROUP BY school_key, listed
)
SELECT record_id, university_name, year, first(listed ORDER BY n DESC, listed) AS country,
       count(listed) AS n_countries
FROM award_rankings LEFT JOIN votes ON school_key = lower(trim(university_name, ' '))
GROUP BY record_id, university_name, year
