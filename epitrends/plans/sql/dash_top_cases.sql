-- Ten countries with most cases as 32-bit whole numbers, missing as 0.
WITH c AS (
  SELECT _c0 AS country,
         CASE WHEN _c1 IS NULL THEN 0
              WHEN regexp_full_match(_c1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(TRUNC(TRY_CAST(_c1 AS DOUBLE)) AS INTEGER) END AS cases
  FROM case_total_report
)
SELECT country, cases FROM c ORDER BY cases DESC NULLS LAST, country ASC NULLS FIRST LIMIT 10
