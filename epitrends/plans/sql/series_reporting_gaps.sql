-- Per series: reporting span, days reported, days missing inside the span and the longest gap.
WITH days AS (
  SELECT DISTINCT country, province, observation_date FROM observations WHERE observation_date IS NOT NULL
), gaps AS (
  SELECT *, date_diff('day', LAG(observation_date) OVER (PARTITION BY country, province ORDER BY observation_date),
                      observation_date) - 1 AS gap
  FROM days
)
SELECT country, province, MIN(observation_date) AS first_date, MAX(observation_date) AS last_date,
       COUNT(*) AS days_reported,
       CAST(date_diff('day', MIN(observation_date), MAX(observation_date)) + 1 - COUNT(*) AS BIGINT) AS days_missing,
       CAST(COALESCE(MAX(gap), 0) AS INTEGER) AS longest_gap_days
FROM gaps GROUP BY country, province
