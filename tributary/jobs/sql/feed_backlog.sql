-- ORDER change-log rows waiting for the change feed, per source table.
SELECT source, table_name, count(*) AS waiting,
       count(*) FILTER (WHERE lower(status) = 'unprocessed' OR status = 'Deferred') AS waiting_unmerged,
       min(created_ts) AS oldest_created_ts,
       (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(min(created_ts))) / 3600e6 AS oldest_age_hours
FROM prestage_log WHERE object_name = 'ORDER' AND cdc_status = 'UNPROCESSED'
GROUP BY source, table_name
