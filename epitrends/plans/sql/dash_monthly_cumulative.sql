-- World cumulative cases per month as delivered text, without the all-NULL row.
SELECT _c0 AS month, _c1 AS cum_cases FROM monthly_cum_report WHERE _c0 IS NOT NULL
