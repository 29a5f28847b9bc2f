-- Lines whose envelope is valid for CUSTOMER.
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
SELECT file_path, line_number FROM env
WHERE prefix IS NOT NULL AND starts_with(prefix, 'CUSTOMER')
  AND replace(replace(regexp_replace(payload_text, '[^\x20-\x7E]', '', 'g'), '\\', ''), ' " ', ' \\" ') IS NOT NULL AND replace(replace(regexp_replace(payload_text, '[^\x20-\x7E]', '', 'g'), '\\', ''), ' " ', ' \\" ') <> '{}'
  AND (starts_with(suffix, 'N') OR starts_with(suffix, 'Y'))
  AND ends_with(upper(suffix), 'UNPROCESSED')
