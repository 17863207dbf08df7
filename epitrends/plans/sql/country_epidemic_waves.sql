-- Waves of each country's epidemic from the seven-day sums of its series' increases.
WITH peaks AS (
  SELECT country, province, observation_date AS day, CAST(FLOOR(MAX(confirmed)) AS BIGINT) AS c
  FROM observations WHERE observation_date IS NOT NULL GROUP BY ALL
), added AS (
  SELECT country, day, c - COALESCE(LAG(c) OVER (PARTITION BY country, province ORDER BY day), 0) AS n
  FROM peaks WHERE c IS NOT NULL
  UNION ALL SELECT country, day, 0 FROM peaks WHERE c IS NULL
), daily AS (
  SELECT country, day, CAST(SUM(n) AS BIGINT) AS n FROM added GROUP BY ALL
), sums AS (
  SELECT a.country, a.day, SUM(b.n) AS sum_7d
  FROM daily a JOIN daily b ON a.country IS NOT DISTINCT FROM b.country AND b.day BETWEEN a.day - 6 AND a.day
  GROUP BY ALL
), means AS (
  SELECT country, SUM(sum_7d) AS total, COUNT(*) AS days FROM sums GROUP BY ALL
), high AS (
  SELECT s.*, LAG(day) OVER (PARTITION BY s.country ORDER BY day) AS before
  FROM sums s JOIN means m ON s.country IS NOT DISTINCT FROM m.country WHERE s.sum_7d * m.days > m.total
), waves AS (
  SELECT *, SUM(CASE WHEN before IS NULL OR day - before > 14 THEN 1 ELSE 0 END)
            OVER (PARTITION BY country ORDER BY day) AS wave
  FROM high
), spans AS (
  SELECT country, wave, MIN(day) AS start_date, MAX(day) AS end_date, MAX(sum_7d) AS top FROM waves GROUP BY ALL
)
SELECT s.country, CAST(s.wave AS INTEGER) AS wave, start_date, end_date,
       (SELECT MIN(day) FROM waves w
        WHERE w.country IS NOT DISTINCT FROM s.country AND w.wave = s.wave AND w.sum_7d = s.top) AS peak_date,
       (SELECT CAST(SUM(n) AS BIGINT) FROM daily d
        WHERE d.country IS NOT DISTINCT FROM s.country AND d.day BETWEEN start_date AND end_date) AS new_cases
FROM spans s
