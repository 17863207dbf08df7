-- Weekly new cases, new deaths and their ratio per country, from calendar-order daily increments.
WITH peaks AS (
  SELECT observation_date, country, province,
         CAST(FLOOR(MAX(confirmed)) AS BIGINT) AS c, CAST(FLOOR(MAX(deaths)) AS BIGINT) AS d
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), daily AS (
  SELECT country, observation_date, CAST(SUM(c) AS BIGINT) AS cases, CAST(SUM(d) AS BIGINT) AS deaths
  FROM peaks GROUP BY 1, 2
), inc AS (
  SELECT country, observation_date,
         CASE WHEN ROW_NUMBER() OVER w = 1 THEN cases ELSE cases - LAG(cases) OVER w END AS new_cases,
         CASE WHEN ROW_NUMBER() OVER w = 1 THEN deaths ELSE deaths - LAG(deaths) OVER w END AS new_deaths
  FROM daily
  WINDOW w AS (PARTITION BY country ORDER BY observation_date)
), weekly AS (
  SELECT country, CAST(date_trunc('week', observation_date) AS DATE) AS week_start,
         CAST(COALESCE(SUM(new_cases), 0) AS BIGINT) AS new_cases,
         CAST(COALESCE(SUM(new_deaths), 0) AS BIGINT) AS new_deaths
  FROM inc GROUP BY 1, 2
)
SELECT country, week_start, new_cases, new_deaths, CAST(new_deaths AS DOUBLE) / NULLIF(new_cases, 0) AS cfr FROM weekly
