-- Stage with each CUSTOMER key's newest pending change written in, no other rule.
WITH outcomes AS (
  SELECT *, 'Completed' AS outcome FROM prestage_log
  WHERE object_name = 'CUSTOMER' AND (lower(status) = 'unprocessed' OR status = 'Deferred')
)
,
candidates AS (
  SELECT source, table_name, table_key,
         arg_max(object_name, record_sequence_id) AS object_name,
         arg_max(object_id, record_sequence_id) AS object_id,
         arg_max(source_ts, record_sequence_id) AS source_ts,
         arg_max(payload_json, record_sequence_id) AS payload_json,
         arg_max(deleted, record_sequence_id) AS deleted,
         max(record_sequence_id) AS record_sequence_id
  FROM outcomes WHERE outcome = 'Completed'
  GROUP BY source, table_name, table_key
)
,
updated AS (
  SELECT s.source, s.object_name, s.object_id, s.table_name, s.table_key,
         CASE WHEN c.table_key IS NULL THEN s.source_ts ELSE c.source_ts END AS source_ts,
         CASE WHEN c.table_key IS NULL THEN s.payload_json ELSE c.payload_json END AS payload_json,
         CASE WHEN c.table_key IS NULL THEN s.status ELSE 'UnProcessed' END AS status,
         CASE WHEN c.table_key IS NULL THEN s.deleted ELSE c.deleted END AS deleted,
         s.created_ts,
         CASE WHEN c.table_key IS NULL THEN s.last_updated ELSE TIMESTAMP '2026-07-01 00:00:00' END AS last_updated,
         CASE WHEN c.table_key IS NULL THEN s.txn_id ELSE CAST(1000000000 AS BIGINT) END AS txn_id
  FROM stage_rows s LEFT JOIN candidates c
    ON s.object_name = 'CUSTOMER' AND s.source = c.source AND s.table_name = c.table_name AND s.table_key = c.table_key
),
inserted AS (
  SELECT c.source, 'CUSTOMER' AS object_name, c.object_id, c.table_name, c.table_key, c.source_ts, c.payload_json,
         'UnProcessed' AS status, c.deleted, TIMESTAMP '2026-07-01 00:00:00' AS created_ts,
         TIMESTAMP '2026-07-01 00:00:00' AS last_updated, CAST(1000000000 AS BIGINT) AS txn_id
  FROM candidates c
  WHERE NOT EXISTS (
    SELECT 1 FROM stage_rows s
    WHERE s.object_name = 'CUSTOMER' AND s.source = c.source AND s.table_name = c.table_name AND s.table_key = c.table_key)
)
SELECT * FROM updated UNION ALL SELECT * FROM inserted
