-- Second-pass cleaning of every envelope payload.
WITH lines AS (
  SELECT DISTINCT file_path, replace(regexp_extract(file_path, '[^/]*$'), 'Current', '') AS file_name,
         line_number, line AS full_string
  FROM landing_lines
),
env AS (
  SELECT file_path, line_number,
         CASE WHEN regexp_matches(full_string, '\|\{.*\}\|') THEN regexp_extract(full_string, '^(.*?)\|\{', 1) END AS prefix,
         CASE WHEN regexp_matches(full_string, '\|\{.*\}\|') THEN regexp_extract(full_string, '^.*?\|(\{.*\})\|', 1) END AS payload_text,
         CASE WHEN regexp_matches(full_string, '\|\{.*\}\|') THEN regexp_extract(full_string, '^.*?\|\{.*\}\|(.*)$', 1) END AS suffix
  FROM lines
)
SELECT file_path, line_number, replace(replace(regexp_replace(payload_text, '[^\x20-\x7E]', '', 'g'), '\\', ''), ' " ', ' \\" ') AS payload_text
FROM env WHERE payload_text IS NOT NULL
