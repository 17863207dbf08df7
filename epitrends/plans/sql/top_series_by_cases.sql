-- The series with the largest floored confirmed peak, by country.
WITH series AS (
  SELECT country, province, CAST(FLOOR(MAX(confirmed)) AS BIGINT) AS c
  FROM observations GROUP BY country, province
)
SELECT country, c AS max_confirmed FROM series
ORDER BY c DESC NULLS LAST, country ASC NULLS FIRST, province ASC NULLS FIRST
LIMIT 1
