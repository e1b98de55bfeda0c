WITH counts AS (
    SELECT year, female_male_ratio AS ratio, count(*) AS n, count(female_male_ratio) AS n_with_ratio
    FROM teaching_rankings
    GROUP BY year, ratio
)
SELECT year, sum(n)::BIGINT AS n_rows, sum(n - n_with_ratio)::BIGINT AS n_null,
       first(ratio ORDER BY n_with_ratio DESC, ratio) AS mode_ratio, max(n_with_ratio) AS n_mode,
       if(n_null > n_mode, 'Not Available', mode_ratio) AS fill_value
FROM counts
GROUP BY year
