-- Newest statistics, recount need and slice count per job.
WITH jobs AS (
  SELECT j.*, coalesce(v.db_schema_name, j.source_schema) AS base_schema
  FROM repl_jobs j LEFT JOIN view_map v ON j.source_schema = v.view_schema_name
),
stats AS (
  SELECT j.job_id, s.row_count, s.bytes, s.collected_at,
         row_number() OVER (PARTITION BY j.job_id ORDER BY s.collected_at DESC, s.row_count DESC NULLS LAST, s.bytes DESC NULLS LAST) AS r
  FROM jobs j JOIN table_stats s
    ON upper(s.database_name) = j.source_db AND s.table_name = j.base_schema || '.' || j.source_table
  WHERE s.collected_at IS NOT NULL
),
planned AS (
  SELECT j.job_id, j.source_db_type, j.split_count, s.row_count, s.bytes, s.collected_at,
         (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(s.collected_at)) / 86400e6 AS age
  FROM jobs j LEFT JOIN (SELECT * FROM stats WHERE r = 1) s USING (job_id)
),
flagged AS (
  SELECT *, (collected_at IS NULL OR row_count IS NULL
             OR CASE WHEN source_db_type = 'TERADATA' THEN floor(age) ELSE round(age) END > 30) AS needs_recount
  FROM planned
)
SELECT job_id, row_count, bytes, collected_at, needs_recount,
       CAST(CASE WHEN split_count IS NOT NULL THEN split_count
            WHEN needs_recount THEN NULL
            WHEN source_db_type = 'TERADATA' THEN
              CASE WHEN row_count < 1000000 THEN 1 WHEN row_count < 100000000 THEN 2
                   WHEN row_count < 500000000 THEN 3 ELSE 5 END
            ELSE
              CASE WHEN row_count < 1000000 THEN 1 WHEN row_count < 5000000 THEN 2
                   WHEN row_count < 10000000 THEN 3 WHEN row_count < 50000000 THEN 5
                   WHEN row_count < 1000000000 THEN 10 WHEN row_count < 2000000000 THEN 20
                   WHEN row_count < 3000000000 THEN 30 WHEN row_count < 5000000000 THEN 50 ELSE 100 END
       END AS INTEGER) AS slice_count
FROM flagged
