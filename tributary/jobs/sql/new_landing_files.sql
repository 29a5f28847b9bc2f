-- CUSTOMER landed files whose name no earlier run loaded.
SELECT file_path, replace(regexp_extract(file_path, '[^/]*$'), 'Current', '') AS file_name,
       count(DISTINCT line_number) AS lines
FROM landing_lines
WHERE contains(file_path, '/customer/inbound/')
GROUP BY file_path
HAVING replace(regexp_extract(file_path, '[^/]*$'), 'Current', '') NOT IN (
  SELECT file_name FROM prestage_log WHERE file_name IS NOT NULL)
