-- Five countries with the largest summed floored series death peaks.
WITH series AS (
  SELECT country, province, CAST(FLOOR(MAX(deaths)) AS BIGINT) AS d
  FROM observations GROUP BY country, province
), per_country AS (
  SELECT country, CAST(SUM(d) AS BIGINT) AS deaths FROM series GROUP BY country
)
SELECT country, deaths FROM per_country
ORDER BY deaths DESC NULLS LAST, country ASC NULLS FIRST
LIMIT 5
