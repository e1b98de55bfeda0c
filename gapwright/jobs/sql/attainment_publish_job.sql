SELECT *
FROM attainment
