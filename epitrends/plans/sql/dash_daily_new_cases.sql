-- Every row of the daily report under readable names.
SELECT _c0 AS day, _c1 AS new_cases FROM daily_new_report
