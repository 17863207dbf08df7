-- World cumulative cases per month label: floored sum of series monthly peaks.
WITH peaks AS (
  SELECT date_trunc('month', observation_date) AS m, country, province, MAX(confirmed) AS c
  FROM observations GROUP BY 1, 2, 3
)
SELECT strftime(m, '%-m-%Y') AS month, CAST(FLOOR(SUM(c)) AS BIGINT) AS cum_cases
FROM peaks GROUP BY m
