-- Lines with exactly nine '|'-separated fields, as positional columns.
WITH lines AS (SELECT DISTINCT file_path, line_number, line FROM landing_lines),
parts AS (SELECT file_path, line_number, string_split(line, '|') AS f FROM lines)
SELECT file_path, line_number, f[1] AS object_name, f[2] AS object_id, f[3] AS source, f[4] AS table_name,
       f[5] AS table_key, f[6] AS source_ts_text, f[7] AS payload_text, f[8] AS deleted, f[9] AS status
FROM parts WHERE len(f) = 9
