WITH cells AS (SELECT broad_impact::DOUBLE AS figure FROM impact_rankings WHERE figure IS NOT NULL),
bins AS (
    SELECT *, unnest(range(if(lo = hi, 1, 10)))::INTEGER AS bin
    FROM (SELECT min(figure) AS lo, max(figure) AS hi, (hi - lo) / 10 AS width FROM cells)
    WHERE lo IS NOT NULL
),
placed AS (
    SELECT figure, min(figure) OVER () AS low, max(figure) OVER () AS high,
           if(low = high, 0, least(floor((figure - low) / ((high - low) / 10)), 9)) AS own_bin
    FROM cells
)
SELECT bin, lo + bin * width AS lower_edge, if(bin = 9, hi, lo + (bin + 1) * width) AS upper_edge,
       count(figure) AS n_values
FROM bins LEFT JOIN placed ON own_bin = bin
GROUP BY bin, lo, hi, width
