-- Each date holds what the last run that had rows for it wrote.
SELECT * EXCLUDE (stock_status, _replaced_at, sees_before)
FROM daily_inventory_batches
QUALIFY sees_before = max(sees_before) OVER (PARTITION BY snapshot_date)
