-- Versions of every series' day: one state per load, states that change nothing left out.
WITH ranked AS (
  SELECT country, province, observation_date, ingested_at, confirmed, deaths, recovered,
         ROW_NUMBER() OVER (PARTITION BY country, province, observation_date, ingested_at
                            ORDER BY sno DESC NULLS LAST, confirmed DESC NULLS LAST, deaths DESC NULLS LAST,
                                     recovered DESC NULLS LAST) AS rn
  FROM observations WHERE observation_date IS NOT NULL AND country IS NOT NULL
), states AS (
  SELECT *, ROW_NUMBER() OVER w = 1
         OR confirmed IS DISTINCT FROM LAG(confirmed) OVER w
         OR deaths IS DISTINCT FROM LAG(deaths) OVER w
         OR recovered IS DISTINCT FROM LAG(recovered) OVER w AS changed
  FROM ranked WHERE rn = 1
  WINDOW w AS (PARTITION BY country, province, observation_date ORDER BY ingested_at)
)
SELECT country, province, observation_date, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version,
       confirmed, deaths, recovered, ingested_at AS valid_from, LEAD(ingested_at) OVER w AS valid_to
FROM states WHERE changed
WINDOW w AS (PARTITION BY country, province, observation_date ORDER BY ingested_at)
