WITH known AS (
    UNPIVOT (SELECT 'school_profiles' AS dataset, count(*) AS n_rows, count(COLUMNS(*))
             FROM school_profiles)
    ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_known
    UNION ALL
    UNPIVOT (SELECT 'impact_rankings' AS dataset, count(*) AS n_rows, count(COLUMNS(*))
             FROM impact_rankings)
    ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_known
    UNION ALL
    UNPIVOT (SELECT 'expenditure' AS dataset, count(*) AS n_rows, count(COLUMNS(*))
             FROM expenditure)
    ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_known
    UNION ALL
    UNPIVOT (SELECT 'attainment' AS dataset, count(*) AS n_rows, count(COLUMNS(*))
             FROM attainment)
    ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_known
    UNION ALL
    UNPIVOT (SELECT 'school_countries' AS dataset, count(*) AS n_rows, count(COLUMNS(*))
             FROM school_countries)
    ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_known
    UNION ALL
    UNPIVOT (SELECT 'award_rankings' AS dataset, count(*) AS n_rows, count(COLUMNS(*))
             FROM award_rankings)
    ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_known
    UNION ALL
    UNPIVOT (SELECT 'teaching_rankings' AS dataset, count(*) AS n_rows, count(COLUMNS(*))
             FROM teaching_rankings)
    ON COLUMNS(* EXCLUDE (dataset, n_rows)) INTO NAME column_name VALUE n_known
)
SELECT dataset, column_name, n_rows, n_rows - n_known AS n_null,
       n_null / nullif(n_rows, 0) AS null_share
FROM known
