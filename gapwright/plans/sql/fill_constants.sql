SELECT record_id, coalesce(raw.country, 'Not Available') AS country,
       if(NOT isnan(raw.score), raw.score, 0) AS score,
       coalesce(raw.patents::DOUBLE, 10000.5) AS patents,
       if(raw.country IS NULL, 1, 0) + if(NOT isnan(raw.score), 0, 1)
           + if(raw.patents IS NULL, 1, 0) AS n_filled
FROM impact_rankings AS raw
