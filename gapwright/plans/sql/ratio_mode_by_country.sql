WITH counts AS (
    SELECT country, year, female_male_ratio AS ratio, count(*) AS n,
           count(female_male_ratio) AS n_with_ratio
    FROM teaching_rankings
    GROUP BY country, year, ratio
)
SELECT country, year, first(ratio ORDER BY n_with_ratio DESC, ratio) AS mode_ratio,
       max(n_with_ratio) AS n_mode, sum(n_with_ratio)::BIGINT AS n_known, sum(n)::BIGINT AS n_rows
FROM counts
GROUP BY country, year
