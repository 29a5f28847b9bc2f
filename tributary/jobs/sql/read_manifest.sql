-- Archive listing lines: member file, archive file and listing time.
WITH lines AS (SELECT DISTINCT file_path, line_number, line FROM landing_lines WHERE contains(file_path, '/zip_logs/')),
parts AS (SELECT file_path, line_number, string_split(line, ',') AS f FROM lines)
SELECT file_path, line_number, f[1] AS member_file, f[2] AS archive_file,
       CASE WHEN regexp_full_match(f[3], '[0-9]{14}') THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS listed_at
FROM parts WHERE len(f) >= 3
