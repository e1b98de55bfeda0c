SELECT year, column_name, count(*) AS n_values, quantile_cont(figure, 0.25) AS q1,
       quantile_cont(figure, 0.5) AS median, quantile_cont(figure, 0.75) AS q3
FROM award_rankings
UNPIVOT (figure FOR column_name IN (total_score, alumni, award, hici, ns, pub, pcp))
WHERE isfinite(figure)
GROUP BY year, column_name
