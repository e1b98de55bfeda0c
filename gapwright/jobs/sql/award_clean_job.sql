WITH kept AS (FROM award_rankings WHERE university_name IS NOT NULL AND award IS NOT NULL),
fill_value AS (SELECT avg(ns) FROM kept WHERE isfinite(ns))
SELECT * REPLACE (if(ns IS NULL OR isnan(ns), coalesce((FROM fill_value), ns), ns) AS ns)
FROM kept
