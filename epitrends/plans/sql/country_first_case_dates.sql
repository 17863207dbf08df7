-- First dates with a positive confirmed and a positive deaths count per country.
SELECT country,
       MIN(CASE WHEN confirmed > 0 THEN observation_date END) AS first_case_date,
       MIN(CASE WHEN deaths > 0 THEN observation_date END) AS first_death_date
FROM observations WHERE observation_date IS NOT NULL
GROUP BY country
