WITH kept AS (FROM award_rankings WHERE university_name IS NOT NULL AND award IS NOT NULL),
fill_value AS (SELECT avg(ns) FROM kept WHERE isfinite(ns)),
marked AS (
    SELECT *, (ns IS NULL OR isnan(ns)) AND (FROM fill_value) IS NOT NULL AS ns_filled FROM kept
)
SELECT record_id, university_name, year, award,
       if(ns_filled, (FROM fill_value), ns) AS ns, ns_filled
FROM marked
