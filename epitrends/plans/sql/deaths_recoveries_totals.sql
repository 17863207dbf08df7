-- All-row confirmed sum, sums of each country's death and recovery peaks.
WITH per_country AS (
  SELECT country, MAX(deaths) AS d, MAX(recovered) AS r FROM observations GROUP BY country
)
SELECT (SELECT CAST(FLOOR(SUM(confirmed)) AS BIGINT) FROM observations) AS total_confirmed,
       SUM(d) AS total_deaths,
       CAST(FLOOR(SUM(r)) AS BIGINT) AS total_recovered
FROM per_country
