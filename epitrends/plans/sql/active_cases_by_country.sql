-- Confirmed, deaths, recovered and active cases per country on its latest date.
WITH latest AS (
  SELECT country, MAX(observation_date) AS d FROM observations
  WHERE observation_date IS NOT NULL GROUP BY country
), peaks AS (
  SELECT o.country, o.province, o.observation_date,
         CAST(FLOOR(MAX(o.confirmed)) AS BIGINT) AS c, CAST(FLOOR(MAX(o.deaths)) AS BIGINT) AS de,
         CAST(FLOOR(MAX(o.recovered)) AS BIGINT) AS r
  FROM observations o JOIN latest l
    ON o.country IS NOT DISTINCT FROM l.country AND o.observation_date = l.d
  GROUP BY 1, 2, 3
), per_country AS (
  SELECT country, observation_date, CAST(SUM(c) AS BIGINT) AS confirmed,
         CAST(SUM(de) AS BIGINT) AS deaths, CAST(SUM(r) AS BIGINT) AS recovered
  FROM peaks GROUP BY 1, 2
)
SELECT country, observation_date, confirmed, deaths, recovered,
       confirmed - COALESCE(deaths, 0) - COALESCE(recovered, 0) AS active
FROM per_country
