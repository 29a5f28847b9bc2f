-- Rank-bucket ranges of entry_id (the ledger's split column) with their row counts, n = 5.
WITH ranked AS (
  SELECT entry_id AS v, rank() OVER (ORDER BY entry_id) AS rnk, count(*) OVER () AS cnt
  FROM ledger_entries WHERE entry_id IS NOT NULL
),
bounds AS (SELECT ((rnk - 1) * 5) // cnt AS bucket, max(v) AS max_value FROM ranked GROUP BY 1),
ranged AS (
  SELECT bucket, lag(max_value) OVER (ORDER BY bucket) AS lower_exclusive,
         CASE WHEN lead(bucket) OVER (ORDER BY bucket) IS NOT NULL THEN max_value END AS upper_inclusive
  FROM bounds
),
ranges AS (
  SELECT CAST(row_number() OVER (ORDER BY bucket) AS INTEGER) AS slice_id, lower_exclusive, upper_inclusive
  FROM ranged WHERE lower_exclusive IS NULL OR upper_inclusive IS NULL OR lower_exclusive <> upper_inclusive
)
SELECT 'entry_id' AS split_column, r.slice_id, CAST(r.lower_exclusive AS BIGINT) AS lower_exclusive,
       CAST(r.upper_inclusive AS BIGINT) AS upper_inclusive,
       (SELECT count(*) FROM ledger_entries l WHERE l.entry_id IS NOT NULL
          AND (r.lower_exclusive IS NULL OR l.entry_id > r.lower_exclusive)
          AND (r.upper_inclusive IS NULL OR l.entry_id <= r.upper_inclusive)) AS rows
FROM ranges r
