-- Series days whose new cases exceed five times the median of the previous 14 non-NULL increments.
WITH daily AS (
  SELECT country, province, observation_date, MAX(confirmed) AS c
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), inc AS (
  SELECT country, province, observation_date,
         c - COALESCE(LAST_VALUE(c IGNORE NULLS) OVER (PARTITION BY country, province ORDER BY observation_date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS new_confirmed
  FROM daily
), med AS (
  SELECT *, MEDIAN(new_confirmed) OVER (PARTITION BY country, province ORDER BY observation_date
                                        ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS trailing_median
  FROM inc WHERE new_confirmed IS NOT NULL
)
SELECT country, province, observation_date, new_confirmed, trailing_median, new_confirmed / trailing_median AS ratio
FROM med WHERE trailing_median > 0 AND new_confirmed > 5 * trailing_median
