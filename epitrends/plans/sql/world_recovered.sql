-- Floor of the sum of series recovery peaks.
WITH series AS (
  SELECT country, province, MAX(recovered) AS r FROM observations GROUP BY country, province
)
SELECT CAST(FLOOR(SUM(r)) AS BIGINT) AS total_recovered FROM series
