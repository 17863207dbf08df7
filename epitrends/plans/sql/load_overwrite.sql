-- The observation table after the load: every delivered row once, eight columns.
SELECT sno, observation_date, province, country, last_update, confirmed, deaths, recovered FROM observations
