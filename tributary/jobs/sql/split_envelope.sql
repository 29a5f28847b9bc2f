-- Every line cut into prefix, payload (first '|{' to last '}|') and suffix, with their fields.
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
SELECT file_path, line_number, prefix, payload_text, suffix,
       split_part(prefix, '|', 1) AS object_name, split_part(prefix, '|', 2) AS object_id,
       split_part(prefix, '|', 3) AS source, split_part(prefix, '|', 4) AS table_name,
       split_part(prefix, '|', 5) AS table_key, split_part(prefix, '|', 6) AS source_ts_text,
       split_part(suffix, '|', 1) AS deleted, split_part(suffix, '|', 2) AS status
FROM env
