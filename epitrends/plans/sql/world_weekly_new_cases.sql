-- World new cases per Monday-start week from calendar-order daily increments.
WITH peaks AS (
  SELECT observation_date, country, province, MAX(confirmed) AS c
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), daily AS (
  SELECT observation_date, CAST(FLOOR(SUM(c)) AS BIGINT) AS cum_cases FROM peaks GROUP BY 1
), inc AS (
  SELECT observation_date,
         CASE WHEN ROW_NUMBER() OVER (ORDER BY observation_date) = 1 THEN cum_cases
              ELSE cum_cases - LAG(cum_cases) OVER (ORDER BY observation_date) END AS new_cases
  FROM daily
)
SELECT CAST(date_trunc('week', observation_date) AS DATE) AS week_start,
       CAST(COALESCE(SUM(new_cases), 0) AS BIGINT) AS new_cases
FROM inc GROUP BY 1
