-- Series-days with two or more rows: row count, distinct rows and confirmed spread.
WITH d AS (SELECT * FROM observations WHERE observation_date IS NOT NULL)
SELECT country, province, observation_date, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM d d2
          WHERE d2.country IS NOT DISTINCT FROM g.country AND d2.province IS NOT DISTINCT FROM g.province
            AND d2.observation_date = g.observation_date)) AS distinct_rows,
       MIN(confirmed) AS min_confirmed, MAX(confirmed) AS max_confirmed
FROM d g
GROUP BY country, province, observation_date
HAVING COUNT(*) >= 2
