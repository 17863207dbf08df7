-- Sum over series of the floored daily confirmed peak, per country and day.
WITH peaks AS (
  SELECT observation_date, country, province, CAST(FLOOR(MAX(confirmed)) AS BIGINT) AS c
  FROM observations GROUP BY 1, 2, 3
)
SELECT observation_date, country, CAST(SUM(c) AS BIGINT) AS cases FROM peaks GROUP BY 1, 2
