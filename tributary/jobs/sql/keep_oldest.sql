-- All but the earliest arrival of each key.
WITH batch AS (
  SELECT * FROM prestage_log
  WHERE object_name = 'CUSTOMER' AND (lower(status) = 'unprocessed' OR status = 'Deferred')
)
SELECT b.record_sequence_id, 'Deferred' AS status
FROM batch b
WHERE b.record_sequence_id > (
  SELECT min(o.record_sequence_id) FROM batch o
  WHERE o.source = b.source AND o.table_name = b.table_name AND o.table_key = b.table_key)
