-- First-pass repair of every delimited payload.
WITH lines AS (
  SELECT DISTINCT file_path, replace(regexp_extract(file_path, '[^/]*$'), 'Current', '') AS file_name,
         line_number, line AS full_string
  FROM landing_lines
),
parts AS (SELECT file_path, line_number, string_split(full_string, '|') AS f FROM lines),
stripped AS (
  SELECT file_path, line_number,
         regexp_replace(regexp_replace(f[7], '[^\x20-\x7E]', '', 'g'), '^\{', '{"') AS p
  FROM parts WHERE len(f) = 9
)
SELECT file_path, line_number,
       replace(replace(replace(replace(replace(replace(replace(p,
         '", ', '", "'),
         ': "', '": "'),
         '\\"', '\\\\"'),
         '" , "', '\\" \\, \\"'),
         '","', '\\"\\,\\"'),
         '"\"', '\\"\\\"'),
         '"\\"', '\\"\\\\"') AS payload_text
FROM stripped
