-- Delivered files with their numbers of bad lines and the rows that good files give.
WITH split AS (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN file_name LIKE '%.tsv' THEN string_split(line, chr(9))
              ELSE [CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                         THEN replace(f[2:-2], '""', '"') ELSE f END
                    FOR f IN regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1)] END AS raw
  FROM observation_lines
), fields AS (
  SELECT line_id, file_name, line_no, line, len(raw) AS n_fields,
         [CASE WHEN x = '' OR x = '\N' THEN NULL ELSE x END FOR x IN raw] AS fs
  FROM split
), typed AS (
  SELECT line_id, file_name, line_no, line, n_fields, fs,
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
)
, reasons AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
              WHEN n_fields <> 8 THEN 'field_count'
              WHEN lower(regexp_replace(regexp_replace(COALESCE(fs[1], ''), '^[\x{FEFF}\s]+', ''), '\s+$', '')) = 'sno' THEN 'header'
              WHEN COALESCE(CASE WHEN regexp_full_match(fs[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(fs[2], '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(fs[2], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(fs[2], '%m/%d/%Y') AS DATE) END) IS NULL THEN 'bad_date'
              WHEN sno IS NULL OR (fs[6] IS NOT NULL AND NOT COALESCE((regexp_full_match(fs[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[6] AS DOUBLE))), false)) OR (fs[7] IS NOT NULL AND NOT COALESCE((regexp_full_match(fs[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[7] AS DOUBLE))), false)) OR (fs[8] IS NOT NULL AND NOT COALESCE((regexp_full_match(fs[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[8] AS DOUBLE))), false)) THEN 'bad_number'
         END AS reason
  FROM typed
), files AS (
  SELECT file_name, COUNT(*) AS lines, COUNT(reason) AS rejected,
         COUNT(*) FILTER (WHERE reason NOT IN ('blank', 'header')) AS bad_lines
  FROM reasons GROUP BY file_name
)
SELECT file_name, lines, bad_lines, bad_lines * 100 <= lines * 2 AS published,
       CASE WHEN bad_lines * 100 <= lines * 2 THEN lines - rejected ELSE 0 END AS rows
FROM files
