-- Floored sums of series monthly peaks per yyyy-MM month.
WITH peaks AS (
  SELECT strftime(observation_date, '%Y-%m') AS month, country, province,
         MAX(confirmed) AS c, MAX(deaths) AS d
  FROM observations GROUP BY 1, 2, 3
)
SELECT month, CAST(FLOOR(SUM(c)) AS BIGINT) AS cum_cases, CAST(FLOOR(SUM(d)) AS BIGINT) AS cum_deaths
FROM peaks GROUP BY month
