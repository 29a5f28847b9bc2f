-- Pending change-log rows per object and source table.
WITH flagged AS (
  SELECT *, (lower(status) = 'unprocessed' OR status IN ('Deferred', 'Reprocess')) AS pending FROM prestage_log
)
SELECT object_name, table_name,
       count(*) FILTER (WHERE pending) AS pending,
       count(*) FILTER (WHERE status = 'Deferred') AS deferred,
       count(*) FILTER (WHERE status = 'Reprocess') AS reprocess,
       count(*) FILTER (WHERE status = 'InProgress') AS stuck,
       min(created_ts) FILTER (WHERE pending) AS oldest_created_ts,
       count(DISTINCT (source, table_key)) FILTER (WHERE pending) AS keys
FROM flagged GROUP BY object_name, table_name
HAVING count(*) FILTER (WHERE pending) > 0
