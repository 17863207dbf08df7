-- Per series and dated day: each measure's peak minus its latest earlier non-NULL peak.
WITH daily AS (
  SELECT country, province, observation_date,
         MAX(confirmed) AS c, MAX(deaths) AS d, MAX(recovered) AS r
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT country, province, observation_date,
       c - COALESCE(LAST_VALUE(c IGNORE NULLS) OVER w, 0) AS new_confirmed,
       d - COALESCE(LAST_VALUE(d IGNORE NULLS) OVER w, 0) AS new_deaths,
       r - COALESCE(LAST_VALUE(r IGNORE NULLS) OVER w, 0) AS new_recovered
FROM daily
WINDOW w AS (PARTITION BY country, province ORDER BY observation_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
