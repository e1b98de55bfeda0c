WITH entries AS (
    SELECT record_id, nullif(lower(trim(institution, ' ')), '') AS school_key, year,
           broad_impact::DOUBLE AS given
    FROM impact_rankings
),
means AS (
    SELECT school_key, year, avg(given) AS own,
           if(own IS NULL, NULL, {'x': year, 'y': own}) AS known
    FROM entries
    WHERE school_key IS NOT NULL AND year IS NOT NULL
    GROUP BY school_key, year
),
neighbours AS (
    SELECT *, max(known) OVER (PARTITION BY school_key ORDER BY year) AS earlier,
           min(known) OVER (PARTITION BY school_key ORDER BY year DESC) AS later
    FROM means
),
offers AS (
    SELECT school_key, year, own, coalesce(earlier.y, later.y) AS carried,
           earlier.y + (later.y - earlier.y) * ((year - earlier.x) / (later.x - earlier.x)) AS line
    FROM neighbours
)
SELECT record_id, school_key, year, coalesce(given, own, line, carried) AS broad_impact,
       CASE WHEN given IS NOT NULL THEN 'given'
            WHEN own IS NOT NULL THEN 'same_period'
            WHEN line IS NOT NULL THEN 'between'
            WHEN carried IS NOT NULL THEN 'nearest'
            ELSE 'none' END AS filled_from
FROM entries LEFT JOIN offers USING (school_key, year)
