-- Outcome of every pending change and every one of a failed merge, the rules applied in order within each object.
WITH
batch AS (
  SELECT * FROM prestage_log
  WHERE object_name IN ('CUSTOMER', 'PRODUCT', 'ORDER')
    AND (lower(status) = 'unprocessed' OR status IN ('Deferred', 'Error', 'Reprocess'))
),
r1 AS (
  SELECT b.*, CASE WHEN EXISTS (
      SELECT 1 FROM batch o
      WHERE o.object_name = b.object_name AND o.source = b.source AND o.table_name = b.table_name AND o.table_key = b.table_key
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
      WHERE o.outcome IS NULL AND o.object_name = r2.object_name AND o.source = r2.source AND o.table_name = r2.table_name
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
SELECT record_sequence_id, object_name, status AS previous_status, outcome AS status FROM outcomes
