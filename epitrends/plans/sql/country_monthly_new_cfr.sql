-- Per country and month: new deaths over new cases, increments in calendar order.
WITH peaks AS (
  SELECT strftime(observation_date, '%Y-%m') AS month, country, province,
         MAX(confirmed) AS c, MAX(deaths) AS d
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), monthly AS (
  SELECT country, month, CAST(FLOOR(SUM(c)) AS BIGINT) AS cc, CAST(FLOOR(SUM(d)) AS BIGINT) AS cd
  FROM peaks GROUP BY 1, 2
), inc AS (
  SELECT country, month,
         CASE WHEN ROW_NUMBER() OVER w = 1 THEN cc ELSE cc - LAG(cc) OVER w END AS new_cases,
         CASE WHEN ROW_NUMBER() OVER w = 1 THEN cd ELSE cd - LAG(cd) OVER w END AS new_deaths
  FROM monthly
  WINDOW w AS (PARTITION BY country ORDER BY month)
)
SELECT country, month, new_cases, new_deaths, new_deaths / NULLIF(new_cases, 0) AS cfr FROM inc
