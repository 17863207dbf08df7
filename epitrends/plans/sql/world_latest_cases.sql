-- World cases on the newest observation date.
WITH peaks AS (
  SELECT country, province, CAST(FLOOR(MAX(confirmed)) AS BIGINT) AS c
  FROM observations
  WHERE observation_date = (SELECT MAX(observation_date) FROM observations)
  GROUP BY 1, 2
)
SELECT CAST(SUM(c) AS BIGINT) AS world_cases FROM peaks
