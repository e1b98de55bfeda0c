SELECT *
FROM teaching_rankings
WHERE COLUMNS(*) IS NOT NULL
  AND NOT (isnan(teaching) OR isnan(research) OR isnan(citations) OR isnan(total_score)
           OR isnan(student_staff_ratio))
