-- The slice of every ledger row by quantity, 0 for NULL.
WITH tiles AS (
  SELECT quantity, ntile(5) OVER (ORDER BY quantity) AS bucket FROM ledger_entries WHERE quantity IS NOT NULL
),
bounds AS (
  SELECT bucket, min(quantity) AS min_value, max(quantity) AS max_value, count(*) AS rows FROM tiles GROUP BY bucket
),
ranged AS (
  SELECT bucket, lag(max_value) OVER (ORDER BY bucket) AS lower_exclusive,
         CASE WHEN lead(bucket) OVER (ORDER BY bucket) IS NOT NULL THEN max_value END AS upper_inclusive
  FROM bounds
),
ranges AS (
  SELECT CAST(row_number() OVER (ORDER BY bucket) AS INTEGER) AS slice_id, lower_exclusive, upper_inclusive
  FROM ranged
  WHERE lower_exclusive IS NULL OR upper_inclusive IS NULL OR lower_exclusive <> upper_inclusive
)
SELECT l.entry_id, coalesce(r.slice_id, 0) AS slice_id
FROM ledger_entries l LEFT JOIN ranges r
  ON l.quantity IS NOT NULL
 AND (r.lower_exclusive IS NULL OR l.quantity > r.lower_exclusive)
 AND (r.upper_inclusive IS NULL OR l.quantity <= r.upper_inclusive)
