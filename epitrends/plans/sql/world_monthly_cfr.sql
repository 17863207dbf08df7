-- World monthly new cases, new deaths and CFR text, previous totals in value order.
WITH peaks AS (
  SELECT strftime(observation_date, '%Y-%m') AS month, country, province,
         MAX(confirmed) AS c, MAX(deaths) AS d
  FROM observations GROUP BY 1, 2, 3
), monthly AS (
  SELECT month, CAST(FLOOR(SUM(c)) AS BIGINT) AS cum_cases, CAST(FLOOR(SUM(d)) AS BIGINT) AS cum_deaths
  FROM peaks GROUP BY month
), inc AS (
  SELECT month,
         cum_cases - COALESCE(LAG(cum_cases) OVER (ORDER BY cum_cases ASC NULLS FIRST, month ASC NULLS FIRST), 0) AS new_cases,
         cum_deaths - COALESCE(LAG(cum_deaths) OVER (ORDER BY cum_deaths ASC NULLS FIRST, month ASC NULLS FIRST), 0) AS new_deaths
  FROM monthly
)
SELECT month, new_cases, new_deaths,
       format('{:,.2f}', new_deaths / NULLIF(new_cases, 0)) AS cfr
FROM inc
