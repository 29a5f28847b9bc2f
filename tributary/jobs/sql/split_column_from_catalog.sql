-- Each job's split column from the catalog, or its override.
WITH jobs AS (
  SELECT j.*, coalesce(v.db_schema_name, j.source_schema) AS base_schema
  FROM repl_jobs j LEFT JOIN view_map v ON j.source_schema = v.view_schema_name
),
cand AS (
  SELECT j.job_id, j.source_db_type, c.column_name, c.num_distinct, c.column_id,
         (c.data_type LIKE 'VARCHAR%' OR c.data_type LIKE 'CHAR%') AS is_text
  FROM jobs j JOIN catalog_columns c
    ON c.environment = j.env AND c.db_instance = j.source_db AND c.schema_name = j.base_schema
   AND c.table_name = j.source_table AND c.data_type IS NOT NULL
  WHERE c.nullable = 'N'
    AND (c.data_type LIKE 'NUMBER%' OR c.data_type LIKE 'INTEGER%' OR c.data_type LIKE 'BIGINT%'
      OR c.data_type LIKE 'DECIMAL%' OR c.data_type LIKE 'DATE%' OR c.data_type LIKE 'TIMESTAMP%'
      OR c.data_type LIKE 'VARCHAR%' OR c.data_type LIKE 'CHAR%')
),
best AS (
  SELECT job_id, column_name FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY
      CASE WHEN source_db_type = 'ORACLE' THEN 0 ELSE CAST(is_text AS INTEGER) END,
      CASE WHEN source_db_type = 'ORACLE' THEN num_distinct END DESC NULLS LAST,
      column_id, column_name) AS r
    FROM cand) WHERE r = 1
)
SELECT j.job_id,
       CASE WHEN j.split_column IS NOT NULL AND trim(j.split_column) <> '' THEN j.split_column ELSE b.column_name END AS split_column,
       CASE WHEN j.split_column IS NOT NULL AND trim(j.split_column) <> '' THEN 'OVERRIDE'
            WHEN b.column_name IS NOT NULL THEN 'CATALOG' END AS chosen_by
FROM repl_jobs j LEFT JOIN best b USING (job_id)
