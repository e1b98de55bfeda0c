WITH scored AS (
    SELECT record_id, institution, year, score
    FROM impact_rankings
    WHERE year IS NOT NULL AND isfinite(score)
),
quartiles AS (
    SELECT year, list(score ORDER BY score)[ceil(0.25 * count(*))::BIGINT] AS q1,
           list(score ORDER BY score)[ceil(0.75 * count(*))::BIGINT] AS q3
    FROM scored
    GROUP BY year
)
SELECT scored.*, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       if(score < lower_fence, 'low', 'high') AS side
FROM scored JOIN quartiles USING (year)
WHERE score < lower_fence OR score > upper_fence
