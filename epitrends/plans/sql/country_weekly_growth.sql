-- Weekly new cases per country and the ratio to the preceding calendar week.
WITH peaks AS (
  SELECT observation_date, country, province, CAST(FLOOR(MAX(confirmed)) AS BIGINT) AS c
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), daily AS (
  SELECT country, observation_date, CAST(SUM(c) AS BIGINT) AS cases FROM peaks GROUP BY 1, 2
), inc AS (
  SELECT country, observation_date,
         CASE WHEN ROW_NUMBER() OVER w = 1 THEN cases ELSE cases - LAG(cases) OVER w END AS new_cases
  FROM daily
  WINDOW w AS (PARTITION BY country ORDER BY observation_date)
), weekly AS (
  SELECT country, CAST(date_trunc('week', observation_date) AS DATE) AS week_start,
         CAST(COALESCE(SUM(new_cases), 0) AS BIGINT) AS new_cases
  FROM inc GROUP BY 1, 2
)
SELECT a.country, a.week_start, a.new_cases,
       CAST(a.new_cases AS DOUBLE) / NULLIF(b.new_cases, 0) AS growth_ratio
FROM weekly a LEFT JOIN weekly b
  ON b.country IS NOT DISTINCT FROM a.country AND b.week_start = a.week_start - INTERVAL 7 DAY
