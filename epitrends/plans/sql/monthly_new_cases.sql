-- World new cases per month label, previous total in value order.
WITH peaks AS (
  SELECT date_trunc('month', observation_date) AS m, country, province, MAX(confirmed) AS c
  FROM observations GROUP BY 1, 2, 3
), monthly AS (
  SELECT m, CAST(FLOOR(SUM(c)) AS BIGINT) AS cum_cases FROM peaks GROUP BY m
)
SELECT strftime(m, '%-m-%Y') AS month,
       cum_cases - COALESCE(LAG(cum_cases) OVER (ORDER BY cum_cases ASC NULLS FIRST, m ASC NULLS FIRST), 0) AS new_cases
FROM monthly
