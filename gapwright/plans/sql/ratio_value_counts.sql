SELECT female_male_ratio, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share,
       rank() OVER (ORDER BY count(*) DESC) AS frequency_rank
FROM teaching_rankings
GROUP BY female_male_ratio
