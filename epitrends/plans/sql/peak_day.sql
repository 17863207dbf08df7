-- The largest world daily increase, previous total in value order.
WITH peaks AS (
  SELECT observation_date, country, province, MAX(confirmed) AS c FROM observations GROUP BY 1, 2, 3
), daily AS (
  SELECT observation_date, CAST(FLOOR(SUM(c)) AS BIGINT) AS cum_cases FROM peaks GROUP BY 1
), inc AS (
  SELECT observation_date,
         cum_cases - COALESCE(LAG(cum_cases) OVER (ORDER BY cum_cases ASC NULLS FIRST, observation_date ASC NULLS FIRST), 0) AS new_cases
  FROM daily
)
SELECT strftime(observation_date, '%-m-%-d-%Y') AS day, new_cases FROM inc
ORDER BY new_cases DESC NULLS LAST, observation_date ASC NULLS FIRST
LIMIT 1
