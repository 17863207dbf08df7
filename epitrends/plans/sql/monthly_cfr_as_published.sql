-- The world monthly report over the rows loaded by the end of each UTC load day.
WITH loads AS (
  SELECT observation_date, country, province, confirmed, deaths, CAST(timezone('UTC', ingested_at) AS DATE) AS loaded
  FROM observations
), days AS (
  SELECT DISTINCT loaded AS report_date FROM loads
), peaks AS (
  SELECT strftime(observation_date, '%Y-%m') AS month, country, province, loaded,
         MAX(confirmed) AS c, MAX(deaths) AS d
  FROM loads GROUP BY ALL
), known AS (
  SELECT report_date, month, country, province, MAX(c) AS c, MAX(d) AS d
  FROM days JOIN peaks ON loaded <= report_date GROUP BY ALL
), monthly AS (
  SELECT report_date, month, CAST(FLOOR(SUM(c)) AS BIGINT) AS cum_cases, CAST(FLOOR(SUM(d)) AS BIGINT) AS cum_deaths
  FROM known GROUP BY ALL
), inc AS (
  SELECT report_date, month,
         cum_cases - COALESCE(LAG(cum_cases) OVER (PARTITION BY report_date ORDER BY cum_cases ASC NULLS FIRST, month ASC NULLS FIRST), 0) AS new_cases,
         cum_deaths - COALESCE(LAG(cum_deaths) OVER (PARTITION BY report_date ORDER BY cum_deaths ASC NULLS FIRST, month ASC NULLS FIRST), 0) AS new_deaths
  FROM monthly
)
SELECT report_date, month, new_cases, new_deaths, format('{:,.2f}', new_deaths / NULLIF(new_cases, 0)) AS cfr
FROM inc
