WITH offers AS (
    SELECT lower(trim(unnest(string_split(subjects_offered, ',')), ' ')) AS subject,
           lower(trim(university_name, ' ')) AS school, lower(trim(country, ' ')) AS country_key
    FROM school_profiles
)
SELECT subject, count(DISTINCT school) AS n_schools,
       count(DISTINCT nullif(country_key, '')) AS n_countries
FROM offers
WHERE subject <> '' AND school <> ''
GROUP BY subject
