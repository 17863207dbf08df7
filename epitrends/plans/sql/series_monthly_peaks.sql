-- Confirmed and deaths peaks per series and yyyy-MM month.
SELECT strftime(observation_date, '%Y-%m') AS month, country, province,
       MAX(confirmed) AS max_cases, MAX(deaths) AS max_deaths
FROM observations
GROUP BY strftime(observation_date, '%Y-%m'), country, province
