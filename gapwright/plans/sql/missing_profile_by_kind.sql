SELECT column_name, count(*) FILTER (cell IS NULL) AS n_null,
       count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER (regexp_full_match(cell, ' +')) AS n_blank, 0::BIGINT AS n_nan,
       count(*) FILTER (trim(cell, ' ') <> '') AS n_present
FROM school_profiles UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    university_name, world_rank, country, scores_overall, stats_number_students,
    stats_pc_intl_students, stats_female_male_ratio, subjects_offered
))
GROUP BY column_name
UNION ALL
SELECT column_name, count(*) FILTER (cell IS NULL), 0, 0, count(*) FILTER (isnan(cell)),
       count(*) FILTER (NOT isnan(cell))
FROM school_profiles UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    scores_teaching, scores_research, scores_citations, stats_student_staff_ratio
))
GROUP BY column_name
