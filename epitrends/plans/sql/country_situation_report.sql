-- Cases, deaths, fatality ratio, active cases and day of most new cases per country.
WITH peaks AS (
  SELECT observation_date, country, province, CAST(FLOOR(MAX(confirmed)) AS BIGINT) AS c,
         CAST(FLOOR(MAX(deaths)) AS BIGINT) AS d, CAST(FLOOR(MAX(recovered)) AS BIGINT) AS r
  FROM observations WHERE observation_date IS NOT NULL GROUP BY ALL
), daily AS (
  SELECT country, observation_date AS day, CAST(SUM(c) AS BIGINT) AS c, CAST(SUM(d) AS BIGINT) AS d, CAST(SUM(r) AS BIGINT) AS r
  FROM peaks GROUP BY ALL
), latest AS (
  SELECT country, c AS cases, c - COALESCE(d, 0) - COALESCE(r, 0) AS active
  FROM daily QUALIFY ROW_NUMBER() OVER (PARTITION BY country ORDER BY day DESC) = 1
), inc AS (
  SELECT country, day, CASE WHEN ROW_NUMBER() OVER w = 1 THEN c ELSE c - LAG(c) OVER w END AS n
  FROM daily WINDOW w AS (PARTITION BY country ORDER BY day)
), worst AS (
  SELECT country, day, n FROM inc WHERE n IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY country ORDER BY n DESC, day) = 1
), series AS (
  SELECT country, province, CAST(FLOOR(MAX(deaths)) AS BIGINT) AS d, MAX(deaths) AS md, MAX(confirmed) AS mc
  FROM observations GROUP BY ALL
), countries AS (
  SELECT country, CAST(SUM(d) AS BIGINT) AS deaths, MAX(md) / NULLIF(MAX(mc), 0) AS cfr FROM series GROUP BY ALL
)
SELECT c.country, l.cases, c.deaths, c.cfr, l.active, w.day AS peak_day, w.n AS peak_new_cases
FROM countries c
LEFT JOIN latest l ON c.country IS NOT DISTINCT FROM l.country
LEFT JOIN worst w ON c.country IS NOT DISTINCT FROM w.country
