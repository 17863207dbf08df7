-- Provinces' monthly new cases, their share of the country's and their rank.
WITH peaks AS (
  SELECT country, province, strftime(observation_date, '%Y-%m') AS month, CAST(FLOOR(MAX(confirmed)) AS BIGINT) AS peak
  FROM observations WHERE observation_date IS NOT NULL GROUP BY ALL
), known AS (
  SELECT country, province, month, peak - COALESCE(LAG(peak) OVER (PARTITION BY country, province ORDER BY month), 0) AS new_cases
  FROM peaks WHERE peak IS NOT NULL
  UNION ALL SELECT country, province, month, NULL FROM peaks WHERE peak IS NULL
), totals AS (
  SELECT country, month, SUM(new_cases) AS total FROM known GROUP BY ALL
)
SELECT k.country, k.month, k.province, k.new_cases,
       CASE WHEN total > 0 THEN CAST(k.new_cases AS DOUBLE) / CAST(total AS DOUBLE) END AS share,
       CAST(RANK() OVER (PARTITION BY k.country, k.month ORDER BY k.new_cases DESC NULLS LAST) AS INTEGER) AS rank
FROM known k JOIN totals t ON k.country IS NOT DISTINCT FROM t.country AND k.month = t.month
