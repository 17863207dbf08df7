-- Sum over countries of each country's largest deaths value.
SELECT SUM(d) AS total_deaths FROM (SELECT country, MAX(deaths) AS d FROM observations GROUP BY country)
