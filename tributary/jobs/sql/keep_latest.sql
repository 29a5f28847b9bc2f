-- Batch rows older than the newest source_ts of their key.
WITH batch AS (
  SELECT * FROM prestage_log
  WHERE object_name = 'CUSTOMER' AND (lower(status) = 'unprocessed' OR status = 'Deferred')
)
SELECT b.record_sequence_id, 'Passed' AS status
FROM batch b
WHERE b.source_ts < (
  SELECT max(o.source_ts) FROM batch o
  WHERE o.source = b.source AND o.table_name = b.table_name AND o.table_key = b.table_key)
