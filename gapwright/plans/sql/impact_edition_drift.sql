WITH cells AS (
    SELECT column_name, year, value
    FROM (
        UNPIVOT (
            SELECT year,
                   COLUMNS(* EXCLUDE (record_id, institution, country, year, received_at))::DOUBLE
            FROM impact_rankings
        ) ON COLUMNS(* EXCLUDE (year)) INTO NAME column_name VALUE value
    )
    WHERE year IS NOT NULL AND isfinite(value)
),
samples AS (
    SELECT column_name, year, count(*) AS n_values, avg(value) AS mean,
           lag(year) OVER editions AS previous_year,
           avg(value) - lag(avg(value)) OVER editions AS mean_change
    FROM cells
    GROUP BY column_name, year
    WINDOW editions AS (PARTITION BY column_name ORDER BY year)
),
pooled AS (
    SELECT samples.column_name, samples.year, value, cells.year = samples.year AS is_own
    FROM samples JOIN cells USING (column_name)
    WHERE cells.year IN (samples.year, previous_year)
),
gaps AS (
    SELECT column_name, year,
           sum(is_own::INTEGER) OVER up_to / sum(is_own::INTEGER) OVER whole
               - sum(1 - is_own::INTEGER) OVER up_to / sum(1 - is_own::INTEGER) OVER whole AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY column_name, year), up_to AS (whole ORDER BY value)
)
SELECT samples.*, max(abs(gap)) AS distance
FROM samples JOIN gaps USING (column_name, year)
WHERE previous_year IS NOT NULL
GROUP BY ALL
