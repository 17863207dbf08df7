-- Floor of the sum of confirmed over every row.
SELECT CAST(FLOOR(SUM(confirmed)) AS BIGINT) AS total_confirmed
FROM observations
