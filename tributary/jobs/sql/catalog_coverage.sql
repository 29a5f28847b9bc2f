-- Typed catalog columns per job.
WITH jobs AS (
  SELECT j.*, coalesce(v.db_schema_name, j.source_schema) AS base_schema
  FROM repl_jobs j LEFT JOIN view_map v ON j.source_schema = v.view_schema_name
)
SELECT j.job_id, j.base_schema, count(c.column_name) AS typed_columns, count(c.column_name) > 0 AS covered
FROM jobs j LEFT JOIN catalog_columns c
  ON c.environment = j.env AND c.db_instance = j.source_db AND c.schema_name = j.base_schema
 AND c.table_name = j.source_table AND c.data_type IS NOT NULL
GROUP BY j.job_id, j.base_schema
