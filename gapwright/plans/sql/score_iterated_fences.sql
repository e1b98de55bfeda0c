WITH RECURSIVE passes AS (
    SELECT year, count(*) AS n_values, 0 AS n_rounds, list(score ORDER BY score) AS scores
    FROM impact_rankings
    WHERE year IS NOT NULL AND isfinite(score)
    GROUP BY year
    UNION ALL
    SELECT year, n_values, n_rounds + 1,
           list_filter(scores,
                       lambda x: x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS kept
    FROM (
        SELECT *, scores[ceil(0.25 * len(scores))::BIGINT] AS q1,
               scores[ceil(0.75 * len(scores))::BIGINT] AS q3
        FROM passes
    )
    WHERE len(kept) < len(scores)
)
SELECT year, n_values, n_rounds, len(scores) AS n_kept, list_min(scores) AS min_kept,
       list_max(scores) AS max_kept, list_avg(scores) AS mean_kept
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY year)
