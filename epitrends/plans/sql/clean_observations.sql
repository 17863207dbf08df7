-- Clean observations from both formats: dates in two layouts, comma-free names.
WITH split AS (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN file_name LIKE '%.tsv' THEN string_split(line, chr(9))
              ELSE [CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                         THEN replace(f[2:-2], '""', '"') ELSE f END
                    FOR f IN regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1)] END AS raw
  FROM observation_lines
), fields AS (
  SELECT line_id, file_name, line_no, line,
         [CASE WHEN x = '' OR x = '\N' THEN NULL ELSE x END FOR x IN raw] AS fs
  FROM split
), typed AS (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN regexp_full_match(fs[1], '[+-]?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS sno,
         fs[2] AS date_text,
         fs[3] AS province, fs[4] AS country, fs[5] AS last_update,
         CASE WHEN regexp_full_match(fs[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR fs[6] = 'NaN'
              THEN TRY_CAST(fs[6] AS DOUBLE) END AS confirmed,
         CASE WHEN regexp_full_match(fs[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR fs[7] = 'NaN'
              THEN TRY_CAST(fs[7] AS DOUBLE) END AS deaths,
         CASE WHEN regexp_full_match(fs[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR fs[8] = 'NaN'
              THEN TRY_CAST(fs[8] AS DOUBLE) END AS recovered
  FROM fields
  WHERE NOT regexp_full_match(line, '\s*')
)
SELECT file_name, line_no, sno, COALESCE(CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(date_text, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(date_text, '%m/%d/%Y') AS DATE) END) AS observation_date, replace(province, ',', '-') AS province, replace(country, ',', '-') AS country, last_update, confirmed, deaths, recovered
FROM typed WHERE COALESCE(CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(date_text, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(date_text, '%m/%d/%Y') AS DATE) END) IS NOT NULL
