-- Series whose last dated row precedes the latest date, with days of silence.
WITH last AS (
  SELECT country, province, MAX(observation_date) AS last_date
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2
)
SELECT country, province, last_date,
       CAST(date_diff('day', last_date, (SELECT MAX(observation_date) FROM observations)) AS INTEGER) AS days_silent
FROM last WHERE last_date < (SELECT MAX(observation_date) FROM observations)
