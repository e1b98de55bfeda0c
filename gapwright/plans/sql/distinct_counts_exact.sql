WITH counted AS (
    SELECT {'n': count(DISTINCT COLUMNS(* EXCLUDE (record_id, received_at))),
            'has_null': count(COLUMNS(* EXCLUDE (record_id, received_at))) < count(*)}
    FROM impact_rankings
)
SELECT column_name, tally.n + tally.has_null::INTEGER AS n_distinct, tally.has_null AS has_null
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME column_name VALUE tally)
