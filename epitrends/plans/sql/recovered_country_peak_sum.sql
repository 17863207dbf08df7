-- Floor of the sum over countries of each country's largest recovered value.
SELECT CAST(FLOOR(SUM(r)) AS BIGINT) AS total_recovered
FROM (SELECT country, MAX(recovered) AS r FROM observations GROUP BY country)
