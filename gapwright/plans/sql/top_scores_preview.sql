SELECT (row_number() OVER (ORDER BY score DESC, record_id))::INTEGER AS place,
       record_id, institution, country, year, score
FROM impact_rankings
WHERE isfinite(score)
QUALIFY place <= 20
