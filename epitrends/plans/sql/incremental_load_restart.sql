-- World daily totals over all rows, the NULL date as one row.
WITH peaks AS (
  SELECT observation_date, country, province, MAX(confirmed) AS c FROM observations GROUP BY 1, 2, 3
)
SELECT observation_date, CAST(FLOOR(SUM(c)) AS BIGINT) AS cum_cases FROM peaks GROUP BY 1
