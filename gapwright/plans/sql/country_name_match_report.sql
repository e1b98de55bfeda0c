WITH alias_pairs AS (
    SELECT lower(trim(alias_name, ' ')) AS alias_key, lower(trim(country, ' ')) AS target
    FROM country_aliases
    WHERE alias_key <> '' AND target <> ''
),
known AS (SELECT DISTINCT lower(trim(country, ' ')) AS known_key FROM school_countries),
routes AS (
    SELECT alias_key, min(target) AS via
    FROM alias_pairs JOIN known ON known_key = target
    GROUP BY alias_key
),
mentions (dataset, country_key) AS (
    SELECT 'expenditure', lower(trim(country, ' ')) FROM expenditure
    UNION ALL
    SELECT 'attainment', lower(trim(country_name, ' ')) FROM attainment
    UNION ALL
    SELECT 'impact_rankings', lower(trim(country, ' ')) FROM impact_rankings
)
SELECT dataset, country_key, count(*) AS n_rows,
       CASE
           WHEN known_key IS NOT NULL THEN 'direct'
           WHEN via IS NOT NULL THEN 'alias'
           ELSE 'unmatched'
       END AS status,
       coalesce(known_key, via) AS matched_country
FROM mentions
LEFT JOIN known ON known_key = country_key
LEFT JOIN routes ON alias_key = country_key
WHERE country_key <> ''
GROUP BY dataset, country_key, known_key, via
