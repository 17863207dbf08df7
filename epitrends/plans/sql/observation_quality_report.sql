-- Per delivered file: rows, header rows, NULL dates, NULL confirmed, exact repeats and late rows.
WITH flagged AS (
  SELECT *,
         (sno IS NULL AND observation_date IS NULL AND country IS NULL AND confirmed IS NULL
          AND deaths IS NULL AND recovered IS NULL) AS is_header
  FROM observations
)
SELECT source_file,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE is_header) AS header_rows,
       COUNT(*) FILTER (WHERE NOT is_header AND observation_date IS NULL) AS null_dates,
       COUNT(*) FILTER (WHERE NOT is_header AND confirmed IS NULL) AS null_confirmed,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM observations o2
                    WHERE o2.source_file = f.source_file)) AS repeated_rows,
       COUNT(*) FILTER (WHERE observation_date IS NOT NULL
                        AND date_diff('day', observation_date, CAST(timezone('UTC', ingested_at) AS DATE)) > 1) AS late_rows
FROM flagged f
GROUP BY source_file
