-- Each country's cases on its own newest date, twenty highest.
WITH peaks AS (
  SELECT observation_date, country, province, CAST(FLOOR(MAX(confirmed)) AS BIGINT) AS c
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), daily AS (
  SELECT observation_date, country, CAST(SUM(c) AS BIGINT) AS cases FROM peaks GROUP BY 1, 2
), latest AS (
  SELECT country, cases,
         ROW_NUMBER() OVER (PARTITION BY country ORDER BY observation_date DESC) AS rn
  FROM daily
)
SELECT country, cases FROM latest WHERE rn = 1
ORDER BY cases DESC NULLS LAST, country ASC NULLS FIRST
LIMIT 20
