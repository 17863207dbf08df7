-- Sum over each country's series of the floored series death peak.
WITH series AS (
  SELECT country, province, CAST(FLOOR(MAX(deaths)) AS BIGINT) AS d
  FROM observations GROUP BY country, province
)
SELECT country, CAST(SUM(d) AS BIGINT) AS deaths FROM series GROUP BY country
