-- Each ledger job's next watermark state after a successful load.
WITH jobs AS (
  SELECT job_id, upper(trim(incremental_column)) AS col FROM repl_jobs
  WHERE source_table = 'LEDGER_ENTRIES' AND incremental_column IS NOT NULL AND trim(incremental_column) <> ''
),
m AS (
  SELECT max(entry_id) AS entry_id, max(quantity) AS quantity, max(posting_date) AS posting_date,
         max(created_at) AS created_at, max(updated_at) AS updated_at FROM ledger_entries
),
hw AS (
  SELECT job_id, col IN ('POSTING_DATE', 'CREATED_AT', 'UPDATED_AT') AS is_date,
         CASE col WHEN 'POSTING_DATE' THEN CAST(m.posting_date AS TIMESTAMP) WHEN 'CREATED_AT' THEN m.created_at
                  WHEN 'UPDATED_AT' THEN m.updated_at END AS max_ts,
         CASE col WHEN 'ENTRY_ID' THEN m.entry_id WHEN 'QUANTITY' THEN m.quantity END AS max_id
  FROM jobs, m
)
SELECT h.job_id, CASE WHEN h.is_date THEN 'DATE' ELSE 'ID' END AS extract_type,
       CASE WHEN h.is_date THEN CASE WHEN w.job_id IS NULL THEN h.max_ts ELSE w.to_ts END END AS from_ts,
       CASE WHEN h.is_date THEN h.max_ts END AS to_ts,
       CASE WHEN h.is_date AND w.job_id IS NOT NULL THEN w.from_ts END AS prev_from_ts,
       CASE WHEN h.is_date AND w.job_id IS NOT NULL THEN w.to_ts END AS prev_to_ts,
       CASE WHEN NOT h.is_date THEN CASE WHEN w.job_id IS NULL THEN h.max_id ELSE w.to_id END END AS from_id,
       CASE WHEN NOT h.is_date THEN h.max_id END AS to_id,
       CASE WHEN NOT h.is_date AND w.job_id IS NOT NULL THEN w.from_id END AS prev_from_id,
       CASE WHEN NOT h.is_date AND w.job_id IS NOT NULL THEN w.to_id END AS prev_to_id
FROM hw h LEFT JOIN watermarks w USING (job_id)
