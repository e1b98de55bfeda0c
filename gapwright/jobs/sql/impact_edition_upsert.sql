SELECT lower(trim(institution, ' ')) AS school_key, year, record_id, institution, country,
       broad_impact, score, received_at
FROM impact_rankings
WHERE school_key <> '' AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY school_key, year ORDER BY received_at DESC, record_id DESC
) = 1
