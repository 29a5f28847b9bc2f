-- Each record's stage rows against the change that the last run merged.
WITH last_change AS (
    SELECT * FROM prestage_log WHERE status = 'Completed'
    QUALIFY row_number() OVER (
        PARTITION BY object_name, source, table_name, table_key
        ORDER BY txn_id DESC NULLS LAST, record_sequence_id DESC) = 1
), records AS (
    SELECT object_name, source, table_name, table_key FROM stage_rows
    UNION
    SELECT object_name, source, table_name, table_key FROM last_change
)
SELECT r.object_name, r.source, r.table_name, r.table_key,
       count(s.held) AS stage_count,
       any_value(c.record_sequence_id) AS record_sequence_id,
       CASE WHEN count(s.held) = 0 THEN 'MISSING'
            WHEN any_value(c.record_sequence_id) IS NULL THEN 'NO_HISTORY'
            WHEN bool_or(s.payload_json IS DISTINCT FROM c.payload_json OR s.deleted IS DISTINCT FROM c.deleted
                         OR s.source_ts IS DISTINCT FROM c.source_ts) THEN 'DIFFERS'
            ELSE 'MATCH' END AS finding
FROM records r
LEFT JOIN (SELECT *, 1 AS held FROM stage_rows) s
    ON s.object_name IS NOT DISTINCT FROM r.object_name AND s.source IS NOT DISTINCT FROM r.source
    AND s.table_name IS NOT DISTINCT FROM r.table_name AND s.table_key IS NOT DISTINCT FROM r.table_key
LEFT JOIN last_change c
    ON c.object_name IS NOT DISTINCT FROM r.object_name AND c.source IS NOT DISTINCT FROM r.source
    AND c.table_name IS NOT DISTINCT FROM r.table_name AND c.table_key IS NOT DISTINCT FROM r.table_key
GROUP BY ALL
