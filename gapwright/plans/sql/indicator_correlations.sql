WITH cells AS (
    FROM impact_rankings UNPIVOT INCLUDE NULLS (figure FOR column_name IN (
        quality_of_education, alumni_employment, quality_of_faculty, publications, influence,
        citations, broad_impact, patents, score
    ))
),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           isfinite(a.figure) AND isfinite(b.figure) AS counts,
           if(counts, a.figure, NULL) AS x, if(counts, b.figure, NULL) AS y
    FROM cells AS a
    JOIN cells AS b ON a.record_id = b.record_id AND a.column_name < b.column_name
)
SELECT column_a, column_b, count(x) AS n_pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY column_a, column_b
