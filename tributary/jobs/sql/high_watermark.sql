-- Mark kind and current maximum of each ledger job's incremental column.
WITH jobs AS (
  SELECT job_id, upper(trim(incremental_column)) AS col FROM repl_jobs
  WHERE source_table = 'LEDGER_ENTRIES' AND incremental_column IS NOT NULL AND trim(incremental_column) <> ''
),
m AS (
  SELECT max(entry_id) AS entry_id, max(quantity) AS quantity, max(posting_date) AS posting_date,
         max(created_at) AS created_at, max(updated_at) AS updated_at FROM ledger_entries
)
SELECT job_id,
       CASE WHEN col IN ('POSTING_DATE', 'CREATED_AT', 'UPDATED_AT') THEN 'DATE'
            WHEN col IN ('ENTRY_ID', 'QUANTITY') THEN 'ID' ELSE 'INVALID' END AS extract_type,
       CASE col WHEN 'POSTING_DATE' THEN CAST(m.posting_date AS TIMESTAMP) WHEN 'CREATED_AT' THEN m.created_at
                WHEN 'UPDATED_AT' THEN m.updated_at END AS max_ts,
       CASE col WHEN 'ENTRY_ID' THEN m.entry_id WHEN 'QUANTITY' THEN m.quantity END AS max_id
FROM jobs, m
