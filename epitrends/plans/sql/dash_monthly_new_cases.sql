-- World new cases per month as numbers, without the all-NULL row.
SELECT _c0 AS month,
       CASE WHEN regexp_full_match(_c1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR _c1 = 'NaN'
            THEN TRY_CAST(_c1 AS DOUBLE) END AS new_cases
FROM monthly_new_report WHERE _c0 IS NOT NULL
