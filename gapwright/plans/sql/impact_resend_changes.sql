WITH entries AS (
    SELECT year, lower(trim(institution, ' ')) AS school_key, received_at, record_id, country,
           quality_of_education::VARCHAR AS quality_of_education,
           alumni_employment::VARCHAR AS alumni_employment,
           quality_of_faculty::VARCHAR AS quality_of_faculty, publications::VARCHAR AS publications,
           influence::VARCHAR AS influence, citations::VARCHAR AS citations,
           broad_impact::VARCHAR AS broad_impact, patents::VARCHAR AS patents,
           if(score = 0, 0, score)::VARCHAR AS score
    FROM impact_rankings
    WHERE school_key <> '' AND year IS NOT NULL
),
ends AS (
    SELECT year, column_name, first(cell ORDER BY received_at, record_id) AS earliest,
           last(cell ORDER BY received_at, record_id) AS latest
    FROM entries UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        country, quality_of_education, alumni_employment, quality_of_faculty, publications,
        influence, citations, broad_impact, patents, score
    ))
    GROUP BY year, school_key, column_name
    HAVING count(*) > 1
)
SELECT year, column_name, count(*) AS n_repeated,
       count(*) FILTER (earliest IS NULL AND latest IS NOT NULL) AS n_supplied,
       count(*) FILTER (earliest IS NOT NULL AND latest IS NULL) AS n_withdrawn,
       count(*) FILTER (earliest <> latest) AS n_corrected
FROM ends
GROUP BY year, column_name
