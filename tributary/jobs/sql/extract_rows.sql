-- Rows job 700000 moves: above its stored id mark, up to the current maximum.
SELECT * FROM ledger_entries
WHERE entry_id > (SELECT to_id FROM watermarks WHERE job_id = 700000)
  AND entry_id <= (SELECT max(entry_id) FROM ledger_entries)
