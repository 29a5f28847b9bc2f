-- Batch rows repeating a later arrival of the same key, payload and delete flag.
WITH batch AS (
  SELECT * FROM prestage_log
  WHERE object_name = 'CUSTOMER' AND (lower(status) = 'unprocessed' OR status = 'Deferred')
)
SELECT b.record_sequence_id, 'Passed_Dup_PreStg' AS status, CAST(NULL AS BIGINT) AS execution_id
FROM batch b
WHERE EXISTS (
  SELECT 1 FROM batch o
  WHERE o.source = b.source AND o.table_name = b.table_name AND o.table_key = b.table_key
    AND o.payload_json = b.payload_json AND o.deleted = b.deleted
    AND o.record_sequence_id > b.record_sequence_id)
