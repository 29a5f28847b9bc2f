-- Rank-based buckets of quantity that keep equal values together, n = 5.
WITH ranked AS (
  SELECT quantity, rank() OVER (ORDER BY quantity) AS rnk, count(*) OVER () AS cnt
  FROM ledger_entries WHERE quantity IS NOT NULL
)
SELECT CAST(((rnk - 1) * 5) // cnt AS INTEGER) AS bucket, min(quantity) AS min_value, max(quantity) AS max_value,
       count(*) AS rows
FROM ranked GROUP BY 1
