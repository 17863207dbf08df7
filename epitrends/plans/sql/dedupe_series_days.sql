-- One row per series and day with each measure's peak and the number of rows.
SELECT country, province, observation_date,
       MAX(confirmed) AS confirmed, MAX(deaths) AS deaths, MAX(recovered) AS recovered, COUNT(*) AS rows
FROM observations GROUP BY 1, 2, 3
