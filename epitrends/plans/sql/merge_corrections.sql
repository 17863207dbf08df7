-- Per series and day, the most recently loaded row (ties to the larger sno, NULL sno last).
WITH ranked AS (
  SELECT country, province, observation_date, sno, confirmed, deaths, recovered, ingested_at,
         ROW_NUMBER() OVER (PARTITION BY country, province, observation_date
                            ORDER BY ingested_at DESC, sno DESC NULLS LAST,
                                     confirmed DESC, deaths DESC, recovered DESC) AS rn
  FROM observations WHERE observation_date IS NOT NULL AND country IS NOT NULL
)
SELECT country, province, observation_date, sno, confirmed, deaths, recovered, ingested_at FROM ranked WHERE rn = 1
