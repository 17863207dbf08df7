-- World new cases per month label against the previous calendar month.
WITH peaks AS (
  SELECT date_trunc('month', observation_date) AS m, country, province, MAX(confirmed) AS c
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), monthly AS (
  SELECT m, CAST(FLOOR(SUM(c)) AS BIGINT) AS cum_cases FROM peaks GROUP BY m
)
SELECT strftime(m, '%-m-%Y') AS month,
       CASE WHEN ROW_NUMBER() OVER (ORDER BY m) = 1 THEN cum_cases
            ELSE cum_cases - LAG(cum_cases) OVER (ORDER BY m) END AS new_cases
FROM monthly
