WITH texts AS (
    SELECT university_name, year, trim(world_rank, ' ') AS place,
           trim(international, ' ') AS outlook, trim(income, ' ') AS earnings,
           replace(trim(num_students, ' '), ',', '') AS students,
           trim(international_students, ' ') AS share, trim(female_male_ratio, ' ') AS ratio,
           regexp_full_match(place, '=?\d{1,9}|\d{1,9}[-–]\d{1,9}') AS is_rank
    FROM teaching_rankings
)
SELECT university_name, year,
       if(is_rank, regexp_extract(place, '\d+'), NULL)::INTEGER AS rank_from,
       if(is_rank, regexp_extract(place, '\d+$'), NULL)::INTEGER AS rank_to,
       try_cast(regexp_extract(outlook, '^\d{1,9}(\.\d+)?$') AS DOUBLE) AS international,
       try_cast(regexp_extract(earnings, '^\d{1,9}(\.\d+)?$') AS DOUBLE) AS income,
       try_cast(regexp_extract(students, '^\d{1,9}$') AS INTEGER) AS num_students,
       try_cast(regexp_extract(share, '^(\d{1,9}(\.\d+)?)%$', 1) AS DOUBLE) AS international_pct,
       try_cast(regexp_extract(ratio, '^(\d{1,9}) *: *\d{1,9}(:00)?$', 1) AS INTEGER) AS female_pct
FROM texts
