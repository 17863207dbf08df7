-- Per dated day: world total from rows loaded within one day, the final total and their difference.
WITH d AS (
  SELECT *, date_diff('day', observation_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS lag
  FROM observations WHERE observation_date IS NOT NULL
), final AS (
  SELECT observation_date, CAST(FLOOR(SUM(c)) AS BIGINT) AS final_total
  FROM (SELECT observation_date, country, province, MAX(confirmed) AS c FROM d GROUP BY 1, 2, 3) GROUP BY 1
), first AS (
  SELECT observation_date, CAST(FLOOR(SUM(c)) AS BIGINT) AS first_total
  FROM (SELECT observation_date, country, province, MAX(confirmed) AS c FROM d WHERE lag <= 1 GROUP BY 1, 2, 3)
  GROUP BY 1
)
SELECT f.observation_date, s.first_total, f.final_total, f.final_total - s.first_total AS late_revision
FROM final f LEFT JOIN first s ON s.observation_date = f.observation_date
