-- Record keys holding more than one stage row.
SELECT object_name, source, table_name, table_key, count(*) AS rows,
       count(DISTINCT payload_json) AS payloads, max(source_ts) AS newest_source_ts
FROM stage_rows GROUP BY object_name, source, table_name, table_key HAVING count(*) > 1
