-- Ten largest world daily increases against the previous calendar day present.
WITH peaks AS (
  SELECT observation_date, country, province, MAX(confirmed) AS c
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), daily AS (
  SELECT observation_date, CAST(FLOOR(SUM(c)) AS BIGINT) AS cum_cases FROM peaks GROUP BY 1
), inc AS (
  SELECT observation_date,
         CASE WHEN ROW_NUMBER() OVER (ORDER BY observation_date) = 1 THEN cum_cases
              ELSE cum_cases - LAG(cum_cases) OVER (ORDER BY observation_date) END AS new_cases
  FROM daily
)
SELECT strftime(observation_date, '%-m-%-d-%Y') AS day, new_cases FROM inc
ORDER BY new_cases DESC NULLS LAST, observation_date ASC
LIMIT 10
