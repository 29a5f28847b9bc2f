-- Pending CUSTOMER change-log rows stamped with the run id and marked in progress.
WITH batch AS (
  SELECT * FROM prestage_log
  WHERE object_name = 'CUSTOMER' AND (lower(status) = 'unprocessed' OR status = 'Deferred')
)
SELECT record_sequence_id, 'InProgress' AS status,
       CAST(1000000000 AS BIGINT) AS execution_id, CAST(1000000000 AS BIGINT) AS txn_id
FROM batch
