-- Per country and dated day: cases minus the country's previous dated day's cases.
WITH peaks AS (
  SELECT observation_date, country, province, CAST(FLOOR(MAX(confirmed)) AS BIGINT) AS c
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), daily AS (
  SELECT country, observation_date, CAST(SUM(c) AS BIGINT) AS cases FROM peaks GROUP BY 1, 2
)
SELECT country, observation_date,
       CASE WHEN ROW_NUMBER() OVER w = 1 THEN cases ELSE cases - LAG(cases) OVER w END AS new_cases
FROM daily
WINDOW w AS (PARTITION BY country ORDER BY observation_date)
