-- Per country and month: floored sum of series monthly peaks and its calendar increment.
WITH peaks AS (
  SELECT strftime(observation_date, '%Y-%m') AS month, country, province, MAX(confirmed) AS c
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), monthly AS (
  SELECT country, month, CAST(FLOOR(SUM(c)) AS BIGINT) AS cum_cases FROM peaks GROUP BY 1, 2
)
SELECT country, month, cum_cases,
       CASE WHEN ROW_NUMBER() OVER w = 1 THEN cum_cases ELSE cum_cases - LAG(cum_cases) OVER w END AS new_cases
FROM monthly
WINDOW w AS (PARTITION BY country ORDER BY month)
