-- Series-days where a measure fell below its latest earlier non-NULL value.
WITH daily AS (
  SELECT country, province, observation_date,
         MAX(confirmed) AS confirmed, MAX(deaths) AS deaths, MAX(recovered) AS recovered
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), prev AS (
  SELECT *,
         LAST_VALUE(confirmed IGNORE NULLS) OVER w AS pc,
         LAST_VALUE(deaths IGNORE NULLS) OVER w AS pd,
         LAST_VALUE(recovered IGNORE NULLS) OVER w AS pr
  FROM daily
  WINDOW w AS (PARTITION BY country, province ORDER BY observation_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), stacked AS (
  SELECT country, province, observation_date, 'confirmed' AS measure, pc AS previous_value, confirmed AS value FROM prev
  UNION ALL
  SELECT country, province, observation_date, 'deaths', pd, deaths FROM prev
  UNION ALL
  SELECT country, province, observation_date, 'recovered', pr, recovered FROM prev
)
SELECT country, province, observation_date, measure, previous_value, value, previous_value - value AS "drop"
FROM stacked WHERE value < previous_value
