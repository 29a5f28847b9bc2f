-- State of every record at 2026-04-01: what the last run until then wrote, created by the first.
WITH merged AS (
    SELECT *, row_number() OVER (
        PARTITION BY object_name, source, table_name, table_key, txn_id ORDER BY record_sequence_id DESC) AS nth
    FROM prestage_log
    WHERE status = 'Completed' AND last_updated <= TIMESTAMP '2026-04-01 00:00:00'
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY object_name, source, table_name, table_key ORDER BY txn_id DESC NULLS LAST) AS from_last,
        first_value(object_id) OVER w AS first_object_id,
        first_value(last_updated) OVER w AS first_updated
    FROM merged WHERE nth = 1
    WINDOW w AS (PARTITION BY object_name, source, table_name, table_key ORDER BY txn_id NULLS FIRST)
)
SELECT source, object_name, first_object_id AS object_id, table_name, table_key, source_ts, payload_json,
       'UnProcessed' AS status, deleted, first_updated AS created_ts, last_updated, txn_id
FROM runs WHERE from_last = 1
