-- World CFR per month without the all-NULL row, missing CFR as 0.
SELECT _c0 AS month,
       CASE WHEN _c3 IS NULL THEN 0.0
            WHEN regexp_full_match(_c3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR _c3 = 'NaN'
            THEN TRY_CAST(_c3 AS DOUBLE) END AS cfr
FROM world_cfr_report WHERE _c0 IS NOT NULL
