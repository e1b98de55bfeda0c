SELECT DISTINCT broad_impact
FROM impact_rankings
