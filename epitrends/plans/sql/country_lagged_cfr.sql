-- Per country and dated day: cumulative deaths over the cumulative cases of 14 days earlier.
WITH peaks AS (
  SELECT observation_date, country, province,
         CAST(FLOOR(MAX(confirmed)) AS BIGINT) AS c, CAST(FLOOR(MAX(deaths)) AS BIGINT) AS d
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), daily AS (
  SELECT country, observation_date, CAST(SUM(c) AS BIGINT) AS cases, CAST(SUM(d) AS BIGINT) AS deaths
  FROM peaks GROUP BY 1, 2
)
SELECT a.country, a.observation_date, a.deaths, b.cases AS cases_lagged,
       CAST(a.deaths AS DOUBLE) / NULLIF(b.cases, 0) AS lagged_cfr
FROM daily a LEFT JOIN daily b
  ON b.country IS NOT DISTINCT FROM a.country AND b.observation_date = a.observation_date - INTERVAL 14 DAY
