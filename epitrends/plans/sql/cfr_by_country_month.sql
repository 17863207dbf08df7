-- Peak deaths over peak confirmed per country and month label.
SELECT country, strftime(observation_date, '%-m-%Y') AS month,
       MAX(deaths) / NULLIF(MAX(confirmed), 0) AS cfr
FROM observations
GROUP BY country, strftime(observation_date, '%-m-%Y')
