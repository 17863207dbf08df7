-- Countries whose CFR (missing as 0) is above zero; NaN passes.
WITH c AS (
  SELECT _c0 AS country,
         CASE WHEN _c1 IS NULL THEN 0.0
              WHEN regexp_full_match(_c1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR _c1 = 'NaN'
              THEN TRY_CAST(_c1 AS DOUBLE) END AS cfr
  FROM cfr_country_report
)
SELECT country, cfr FROM c WHERE cfr > 0 OR isnan(cfr)
