-- ORDER change-log rows not fed yet, copied to the change feed.
SELECT record_sequence_id, object_name, object_id, source, table_name, table_key, source_ts, payload_json,
       created_ts, TIMESTAMP '2026-07-01 00:00:00' AS last_updated, execution_id, deleted, status,
       cdc_status, file_name
FROM prestage_log WHERE object_name = 'ORDER' AND cdc_status = 'UNPROCESSED'
