-- Peak deaths over peak confirmed per country.
SELECT country, MAX(deaths) / NULLIF(MAX(confirmed), 0) AS cfr
FROM observations
GROUP BY country
