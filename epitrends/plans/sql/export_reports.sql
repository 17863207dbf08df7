-- Row count of each exported report, equal to its producer's row count.
SELECT 'CFOT' AS report, (SELECT COUNT(*) FROM (SELECT DISTINCT country, strftime(observation_date, '%-m-%Y') FROM observations)) AS rows
UNION ALL SELECT 'CTD', (SELECT COUNT(DISTINCT COALESCE(country, '<null>')) FROM observations)
UNION ALL SELECT 'CTCC', (SELECT COUNT(DISTINCT COALESCE(country, '<null>')) FROM observations WHERE observation_date IS NOT NULL)
UNION ALL SELECT 'TDoCC', (SELECT COUNT(DISTINCT COALESCE(CAST(observation_date AS VARCHAR), '<null>')) FROM observations)
UNION ALL SELECT 'CFbC', (SELECT COUNT(DISTINCT COALESCE(country, '<null>')) FROM observations)
UNION ALL SELECT 'CFRW', (SELECT COUNT(DISTINCT COALESCE(strftime(observation_date, '%Y-%m'), '<null>')) FROM observations)
UNION ALL SELECT 'MNC', (SELECT COUNT(DISTINCT COALESCE(strftime(observation_date, '%Y-%m'), '<null>')) FROM observations)
UNION ALL SELECT 'MCC', (SELECT COUNT(DISTINCT COALESCE(strftime(observation_date, '%Y-%m'), '<null>')) FROM observations)
