-- Each country's day with the largest non-NULL daily new cases, ties to the earliest day.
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
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY new_cases DESC, observation_date ASC) AS rn
  FROM inc WHERE new_cases IS NOT NULL
)
SELECT country, observation_date, new_cases FROM ranked WHERE rn = 1
