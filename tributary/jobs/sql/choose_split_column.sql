-- Profile of every ledger column and the rank of the columns fit to split the table.
WITH prof AS (
  SELECT 'entry_id' AS column_name, 1 AS position, count(*) - count(entry_id) AS nulls, count(DISTINCT entry_id) AS distinct_values, true AS typed FROM ledger_entries
  UNION ALL SELECT 'company_code', 2, count(*) - count(company_code), count(DISTINCT company_code), true FROM ledger_entries
  UNION ALL SELECT 'account_no', 3, count(*) - count(account_no), count(DISTINCT account_no), true FROM ledger_entries
  UNION ALL SELECT 'posting_date', 4, count(*) - count(posting_date), count(DISTINCT posting_date), true FROM ledger_entries
  UNION ALL SELECT 'amount', 5, count(*) - count(amount), count(DISTINCT amount), true FROM ledger_entries
  UNION ALL SELECT 'currency', 6, count(*) - count(currency), count(DISTINCT currency), true FROM ledger_entries
  UNION ALL SELECT 'quantity', 7, count(*) - count(quantity), count(DISTINCT quantity), true FROM ledger_entries
  UNION ALL SELECT 'cost_center', 8, count(*) - count(cost_center), count(DISTINCT cost_center), true FROM ledger_entries
  UNION ALL SELECT 'description', 9, count(*) - count(description), count(DISTINCT description), true FROM ledger_entries
  UNION ALL SELECT 'created_at', 10, count(*) - count(created_at), count(DISTINCT created_at), true FROM ledger_entries
  UNION ALL SELECT 'updated_at', 11, count(*) - count(updated_at), count(DISTINCT updated_at), true FROM ledger_entries
)
SELECT column_name, CAST(position AS INTEGER) AS position, nulls, distinct_values, typed AND nulls = 0 AS eligible,
       CAST(CASE WHEN typed AND nulls = 0 THEN row_number() OVER (PARTITION BY typed AND nulls = 0
            ORDER BY distinct_values DESC, position) END AS INTEGER) AS rank
FROM prof
