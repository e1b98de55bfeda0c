WITH RECURSIVE alias_pairs AS (
    SELECT lower(trim(alias_name, ' ')) AS alias_key, lower(trim(country, ' ')) AS target
    FROM country_aliases
    WHERE alias_key <> '' AND target <> ''
),
pointers AS (
    SELECT alias_key, min(target) AS target
    FROM alias_pairs
    WHERE alias_key <> alias_pairs.target
    GROUP BY alias_key
),
ended AS (
    SELECT alias_key, target AS country_key, 1 AS n_steps
    FROM pointers
    WHERE target NOT IN (SELECT alias_key FROM pointers)
    UNION ALL
    SELECT pointers.alias_key, country_key, n_steps + 1
    FROM pointers JOIN ended ON pointers.target = ended.alias_key
)
SELECT alias_key, country_key, n_steps, country_key IS NULL AS loops
FROM pointers LEFT JOIN ended USING (alias_key)
