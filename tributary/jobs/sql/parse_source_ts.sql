-- Compact source timestamps of every delimited line, parsed or NULL.
WITH lines AS (
  SELECT DISTINCT file_path, replace(regexp_extract(file_path, '[^/]*$'), 'Current', '') AS file_name,
         line_number, line AS full_string
  FROM landing_lines
),
parts AS (SELECT file_path, line_number, string_split(full_string, '|') AS f FROM lines),
texts AS (SELECT file_path, line_number, f[6] AS t FROM parts WHERE len(f) = 9)
SELECT file_path, line_number, t AS source_ts_text,
       CASE WHEN regexp_full_match(t, '[0-9]{14,}') AND substr(t, 13, 2) < '60' AND substr(t, 11, 2) < '60'
                 AND substr(t, 9, 2) < '24'
            THEN try_strptime(substr(t, 1, 14), '%Y%m%d%H%M%S')
                 + to_microseconds(CAST(rpad(substr(t, 15, 6), 6, '0') AS BIGINT)) END AS source_ts
FROM texts
