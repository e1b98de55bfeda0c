WITH cells AS (
    FROM award_rankings UNPIVOT INCLUDE NULLS (
        figure FOR column_name IN (total_score, alumni, award, hici, ns, pub, pcp)
    )
),
pairs AS (
    SELECT gap.column_name AS gap_column, gap.figure IS NULL OR isnan(gap.figure) AS lacks,
           other.column_name, other.figure
    FROM cells AS gap JOIN cells AS other USING (record_id)
    WHERE isfinite(other.figure)
)
SELECT gap_column, column_name,
       count(*) FILTER (lacks) AS n_lacking, count(*) FILTER (NOT lacks) AS n_having,
       avg(figure) FILTER (lacks) AS mean_lacking, avg(figure) FILTER (NOT lacks) AS mean_having,
       if(min(figure) < max(figure), (mean_lacking - mean_having) / stddev_samp(figure), NULL)
           AS difference
FROM pairs
GROUP BY gap_column, column_name
HAVING n_lacking > 0
