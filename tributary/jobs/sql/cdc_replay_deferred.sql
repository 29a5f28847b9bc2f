-- Stage after a replay run of CUSTOMER's pending changes.
WITH
batch AS (
  SELECT * FROM prestage_log
  WHERE object_name = 'CUSTOMER' AND (lower(status) = 'unprocessed' OR status = 'Deferred')
),
r1 AS (
  SELECT b.*, CASE WHEN EXISTS (
      SELECT 1 FROM batch o
      WHERE o.source = b.source AND o.table_name = b.table_name AND o.table_key = b.table_key
        AND o.payload_json = b.payload_json AND o.deleted = b.deleted
        AND o.record_sequence_id > b.record_sequence_id)
    THEN 'Passed_Dup_PreStg' END AS outcome
  FROM batch b
),
r2 AS (
  SELECT r1.* REPLACE (CASE WHEN outcome IS NULL AND EXISTS (
      SELECT 1 FROM stage_rows s
      WHERE s.source = r1.source AND s.table_name = r1.table_name AND s.table_key = r1.table_key
        AND s.payload_json = r1.payload_json AND s.deleted = r1.deleted)
    THEN 'Passed_Dup_Stg' ELSE outcome END AS outcome)
  FROM r1
),
r3 AS (
  SELECT r2.* REPLACE (CASE WHEN outcome IS NULL AND r2.source_ts < (
      SELECT max(o.source_ts) FROM r2 o
      WHERE o.outcome IS NULL AND o.source = r2.source AND o.table_name = r2.table_name
        AND o.table_key = r2.table_key)
    THEN 'Passed' ELSE outcome END AS outcome)
  FROM r2
),
r4 AS (
  SELECT r3.* REPLACE (CASE WHEN outcome IS NULL AND EXISTS (
      SELECT 1 FROM stage_rows s
      WHERE s.source = r3.source AND s.table_name = r3.table_name AND s.table_key = r3.table_key
        AND s.source_ts >= r3.source_ts)
    THEN 'Passed' ELSE outcome END AS outcome)
  FROM r3
),
r5 AS (
  SELECT r4.* REPLACE (CASE WHEN outcome IS NULL AND EXISTS (
      SELECT 1 FROM stage_rows s
      WHERE s.source = r4.source AND s.table_name = r4.table_name AND s.table_key = r4.table_key
        AND s.status <> 'Completed')
    THEN 'Deferred' ELSE outcome END AS outcome)
  FROM r4
),
outcomes AS (
  SELECT r5.* REPLACE (coalesce(outcome, 'Completed') AS outcome) FROM r5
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
