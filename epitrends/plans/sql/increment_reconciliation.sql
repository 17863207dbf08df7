-- Per month: world monthly total, world daily total on the month's last dated day, and the gap.
WITH mpeaks AS (
  SELECT strftime(observation_date, '%Y-%m') AS month, country, province, MAX(confirmed) AS c
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), monthly AS (
  SELECT month, CAST(FLOOR(SUM(c)) AS BIGINT) AS monthly_total FROM mpeaks GROUP BY 1
), dpeaks AS (
  SELECT observation_date, country, province, MAX(confirmed) AS c
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), daily AS (
  SELECT observation_date, CAST(FLOOR(SUM(c)) AS BIGINT) AS total FROM dpeaks GROUP BY 1
), last_day AS (
  SELECT strftime(observation_date, '%Y-%m') AS month, total,
         ROW_NUMBER() OVER (PARTITION BY strftime(observation_date, '%Y-%m') ORDER BY observation_date DESC) AS rn
  FROM daily
)
SELECT m.month, m.monthly_total, l.total AS daily_total, m.monthly_total - l.total AS gap
FROM monthly m LEFT JOIN last_day l ON l.month = m.month AND l.rn = 1
