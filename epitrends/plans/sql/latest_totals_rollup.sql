-- Latest floored confirmed peak per series, with country subtotals and the world total.
WITH dated AS (
  SELECT * FROM observations WHERE observation_date IS NOT NULL
), latest AS (
  SELECT country, province, MAX(observation_date) AS d FROM dated GROUP BY 1, 2
), series AS (
  SELECT o.country, o.province, CAST(FLOOR(MAX(o.confirmed)) AS BIGINT) AS v
  FROM dated o JOIN latest l
    ON o.country IS NOT DISTINCT FROM l.country AND o.province IS NOT DISTINCT FROM l.province
   AND o.observation_date = l.d
  GROUP BY 1, 2
)
SELECT 'series' AS level, country, province, v AS confirmed FROM series
UNION ALL
SELECT 'country', country, NULL, CAST(SUM(v) AS BIGINT) FROM series GROUP BY country
UNION ALL
SELECT 'world', NULL, NULL, CAST(SUM(v) AS BIGINT) FROM series
