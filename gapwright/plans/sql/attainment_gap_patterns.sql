WITH marked AS (
    SELECT series_name, [if(figure IS NULL OR isnan(figure), 0, 1) FOR figure IN figures] AS marks
    FROM (SELECT series_name, list_value(*COLUMNS('^y[0-9]+$')) AS figures FROM attainment)
)
SELECT series_name, array_to_string(marks, '') AS gap_pattern, list_sum(marks)::INTEGER AS n_years,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY series_name) AS series_share
FROM marked
GROUP BY series_name, marks
