-- Every observation row with its yyyy-MM partition month.
SELECT *, strftime(observation_date, '%Y-%m') AS month FROM observations
