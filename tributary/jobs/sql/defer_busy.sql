-- Batch rows whose key's stage row the consumer has not taken yet.
WITH batch AS (
  SELECT * FROM prestage_log
  WHERE object_name = 'CUSTOMER' AND (lower(status) = 'unprocessed' OR status = 'Deferred')
)
SELECT b.record_sequence_id, 'Deferred' AS status
FROM batch b
WHERE EXISTS (
  SELECT 1 FROM stage_rows s
  WHERE s.source = b.source AND s.table_name = b.table_name AND s.table_key = b.table_key
    AND s.status <> 'Completed')
