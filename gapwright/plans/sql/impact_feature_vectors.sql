WITH assembled AS (
    SELECT record_id, broad_impact::DOUBLE AS target,
           list_filter([quality_of_education, alumni_employment, quality_of_faculty, publications,
                        influence, citations, patents, score, year]::DOUBLE[],
                       lambda feature: isfinite(feature)) AS known
    FROM impact_rankings
)
SELECT record_id, if(len(known) = 9, known, NULL) AS features, target,
       CASE WHEN len(known) < 9 THEN 'unusable' WHEN target IS NULL THEN 'predict' ELSE 'train' END
           AS row_use
FROM assembled
