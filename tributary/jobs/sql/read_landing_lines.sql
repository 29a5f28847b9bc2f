-- Every landed line once, with its base file name.
SELECT DISTINCT file_path, replace(regexp_extract(file_path, '[^/]*$'), 'Current', '') AS file_name,
       line_number, line AS full_string
FROM landing_lines
