SELECT record_id, world_rank, university_name, award, year,
       CASE
           WHEN university_name IS NULL AND award IS NULL THEN 'both'
           WHEN university_name IS NULL THEN 'no_name'
           ELSE 'no_award'
       END AS reason
FROM award_rankings
WHERE university_name IS NULL OR award IS NULL
