-- Every calendar day: world active cases with each series at its latest non-NULL daily peaks.
WITH daily AS (
  SELECT country, province, observation_date, MAX(confirmed) AS c, MAX(deaths) AS d, MAX(recovered) AS r
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), series AS (
  SELECT DISTINCT country, province FROM daily
), cal AS (
  SELECT CAST(unnest(generate_series(MIN(observation_date), MAX(observation_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily
), grid AS (
  SELECT s.country, s.province, cal.day,
         (SELECT d2.c FROM daily d2 WHERE d2.country IS NOT DISTINCT FROM s.country
             AND d2.province IS NOT DISTINCT FROM s.province AND d2.observation_date <= cal.day
             AND d2.c IS NOT NULL ORDER BY d2.observation_date DESC LIMIT 1) AS c,
         (SELECT d2.d FROM daily d2 WHERE d2.country IS NOT DISTINCT FROM s.country
             AND d2.province IS NOT DISTINCT FROM s.province AND d2.observation_date <= cal.day
             AND d2.d IS NOT NULL ORDER BY d2.observation_date DESC LIMIT 1) AS d,
         (SELECT d2.r FROM daily d2 WHERE d2.country IS NOT DISTINCT FROM s.country
             AND d2.province IS NOT DISTINCT FROM s.province AND d2.observation_date <= cal.day
             AND d2.r IS NOT NULL ORDER BY d2.observation_date DESC LIMIT 1) AS r
  FROM series s, cal
), totals AS (
  SELECT day, CAST(FLOOR(SUM(c)) AS BIGINT) AS confirmed, CAST(FLOOR(SUM(d)) AS BIGINT) AS deaths,
         CAST(FLOOR(SUM(r)) AS BIGINT) AS recovered
  FROM grid GROUP BY day
)
SELECT day AS observation_date, confirmed, deaths, recovered,
       confirmed - COALESCE(deaths, 0) - COALESCE(recovered, 0) AS active
FROM totals
