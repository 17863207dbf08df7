-- World cumulative cases and deaths per dated day and their ratio.
WITH peaks AS (
  SELECT observation_date, country, province, MAX(confirmed) AS c, MAX(deaths) AS d
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), daily AS (
  SELECT observation_date, CAST(FLOOR(SUM(c)) AS BIGINT) AS cum_cases, CAST(FLOOR(SUM(d)) AS BIGINT) AS cum_deaths
  FROM peaks GROUP BY 1
)
SELECT observation_date, cum_cases, cum_deaths, CAST(cum_deaths AS DOUBLE) / NULLIF(cum_cases, 0) AS cfr FROM daily
