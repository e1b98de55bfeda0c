WITH kept AS (
    SELECT lower(trim(university_name, ' ')) AS school_key, year,
           if(isfinite(ns), ns, NULL) AS given, avg(ns) FILTER (isfinite(ns)) OVER () AS fill_value
    FROM award_rankings
    WHERE university_name IS NOT NULL AND award IS NOT NULL
),
homes AS (
    SELECT lower(trim(school_name, ' ')) AS school_key, lower(trim(country, ' ')) AS country_key
    FROM school_countries
    WHERE school_key <> '' AND country_key <> ''
    GROUP BY school_key, country_key
    QUALIFY row_number() OVER (PARTITION BY school_key ORDER BY count(*) DESC, country_key) = 1
),
editions AS (
    SELECT country_key, year, count(*) AS n_entries, count(*) - count(given) AS n_filled,
           avg(coalesce(given, fill_value)) AS mean_ns
    FROM kept JOIN homes USING (school_key)
    WHERE year IS NOT NULL AND fill_value IS NOT NULL
    GROUP BY country_key, year
)
SELECT editions.*, editions.mean_ns - earlier.mean_ns AS ns_change
FROM editions
LEFT JOIN editions AS earlier
    ON earlier.country_key = editions.country_key AND earlier.year = editions.year - 1
