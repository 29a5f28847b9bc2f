-- Balance of rank-bucket slices of three ledger columns for slice counts 2, 5, 10 and 20.
WITH vals AS (
  SELECT 'entry_id' AS split_column, CAST(entry_id AS VARCHAR) AS v, rank() OVER (ORDER BY entry_id) AS rnk,
         count(*) OVER () AS cnt FROM ledger_entries WHERE entry_id IS NOT NULL
  UNION ALL
  SELECT 'quantity', CAST(quantity AS VARCHAR), rank() OVER (ORDER BY quantity), count(*) OVER ()
  FROM ledger_entries WHERE quantity IS NOT NULL
  UNION ALL
  SELECT 'account_no', account_no, rank() OVER (ORDER BY account_no), count(*) OVER ()
  FROM ledger_entries WHERE account_no IS NOT NULL
),
ns AS (SELECT unnest([2, 5, 10, 20]) AS slice_count),
buckets AS (
  SELECT split_column, slice_count, ((rnk - 1) * slice_count) // cnt AS bucket, count(*) AS rows, any_value(cnt) AS cnt
  FROM vals, ns GROUP BY split_column, slice_count, bucket
)
SELECT split_column, CAST(slice_count AS INTEGER) AS slice_count, count(*) AS slices,
       max(rows) AS largest_slice_rows, max(rows) / any_value(cnt) AS largest_share
FROM buckets GROUP BY split_column, slice_count
