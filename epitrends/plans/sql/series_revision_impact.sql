-- Per month: world total of series monthly peaks, the total of running peaks, their gap, revised series.
WITH peaks AS (
  SELECT strftime(observation_date, '%Y-%m') AS month, country, province, MAX(confirmed) AS c
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), running AS (
  SELECT *, MAX(c) OVER (PARTITION BY country, province ORDER BY month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rc
  FROM peaks
), totals AS (
  SELECT month, CAST(FLOOR(SUM(c)) AS BIGINT) AS monthly_total, CAST(FLOOR(SUM(rc)) AS BIGINT) AS revised_total,
         COUNT(CASE WHEN rc > c THEN 1 END) AS revised_series
  FROM running GROUP BY month
)
SELECT month, monthly_total, revised_total, revised_total - monthly_total AS impact, revised_series FROM totals
