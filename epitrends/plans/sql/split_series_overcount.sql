-- Places stored as several pairs of names, and how much the sums of the pairs' peaks exceed the places' peaks.
WITH placed AS (
  SELECT country AS stored_country, province AS stored_province, lower(trim(country, ' ')) AS country,
         lower(trim(COALESCE(province, ''), ' ')) AS province, confirmed, deaths, recovered
  FROM observations WHERE country IS NOT NULL
), pairs AS (
  SELECT country, province, stored_country, stored_province, FLOOR(MAX(confirmed)) AS c, FLOOR(MAX(deaths)) AS d,
         FLOOR(MAX(recovered)) AS r
  FROM placed GROUP BY ALL
), summed AS (
  SELECT country, province, COUNT(*) AS spellings, SUM(c) AS c, SUM(d) AS d, SUM(r) AS r FROM pairs GROUP BY ALL
), whole AS (
  SELECT country, province, FLOOR(MAX(confirmed)) AS c, FLOOR(MAX(deaths)) AS d, FLOOR(MAX(recovered)) AS r
  FROM placed GROUP BY ALL
)
SELECT country, province, CAST(spellings AS INTEGER) AS spellings, CAST(s.c - w.c AS BIGINT) AS cases_overcount,
       CAST(s.d - w.d AS BIGINT) AS deaths_overcount, CAST(s.r - w.r AS BIGINT) AS recovered_overcount
FROM summed s JOIN whole w USING (country, province) WHERE spellings > 1
