-- A CUSTOMER run's lines, lines with a plausible envelope, and files.
WITH lines AS (
  SELECT DISTINCT file_path, replace(regexp_extract(file_path, '[^/]*$'), 'Current', '') AS file_name,
         line_number, line AS full_string
  FROM landing_lines
),
run AS (
  SELECT * FROM lines
  WHERE contains(file_path, '/customer/inbound/')
    AND file_name NOT IN (SELECT file_name FROM prestage_log WHERE file_name IS NOT NULL)
),
env AS (
  SELECT file_name,
         CASE WHEN regexp_matches(full_string, '\|\{.*\}\|') THEN regexp_extract(full_string, '^(.*?)\|\{', 1) END AS prefix,
         CASE WHEN regexp_matches(full_string, '\|\{.*\}\|') THEN regexp_extract(full_string, '^.*?\|\{.*\}\|(.*)$', 1) END AS suffix
  FROM run
)
SELECT count(*) AS lines,
       count(*) FILTER (WHERE prefix IS NOT NULL AND starts_with(prefix, 'CUSTOMER')
                          AND (starts_with(suffix, 'N') OR starts_with(suffix, 'Y'))
                          AND ends_with(lower(suffix), 'unprocessed')) AS envelope_lines,
       count(DISTINCT file_name) AS files
FROM env
