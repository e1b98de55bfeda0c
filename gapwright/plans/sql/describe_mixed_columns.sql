WITH cells AS (
    SELECT column_name, cell IS NOT NULL AS is_present, cell AS written,
           if(regexp_full_match(cell, ' *-?[0-9]+(\.[0-9]+)? *'), cell, NULL)::DOUBLE AS x
    FROM teaching_rankings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        university_name, world_rank, country, international, income, num_students,
        international_students, female_male_ratio
    ))
    UNION ALL
    SELECT column_name, cell IS NOT NULL, NULL, if(isfinite(cell), cell, NULL)
    FROM teaching_rankings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        teaching, research, citations, total_score, student_staff_ratio, year
    ))
)
SELECT column_name, count(*) FILTER (is_present) AS n_present, count(x) AS n_numeric,
       avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_number, max(x) AS max_number,
       min(written) AS min_text, max(written) AS max_text
FROM cells
GROUP BY column_name
