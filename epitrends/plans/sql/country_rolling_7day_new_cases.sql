-- Seven-day trailing average of each country's daily new cases.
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
)
SELECT a.country, a.observation_date,
       COALESCE((SELECT SUM(b.new_cases) FROM inc b
                 WHERE b.country IS NOT DISTINCT FROM a.country
                   AND b.observation_date BETWEEN a.observation_date - INTERVAL 6 DAY AND a.observation_date), 0) / 7.0 AS avg_7d
FROM inc a
