SELECT column_name, mode_value, count(*) AS n_rows,
       count(*) OVER (PARTITION BY column_name, count(*)) AS n_tied
FROM school_profiles UNPIVOT (mode_value FOR column_name IN (
    university_name, world_rank, country, scores_overall, stats_number_students,
    stats_pc_intl_students, stats_female_male_ratio, subjects_offered
))
GROUP BY column_name, mode_value
QUALIFY rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) = 1
