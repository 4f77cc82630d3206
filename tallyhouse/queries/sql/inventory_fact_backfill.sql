WITH states AS (
    SELECT
        s.*, seen,
        snapshot_date = max(snapshot_date) OVER (PARTITION BY seen, warehouse_id, product_code)
            AS is_latest
    FROM (VALUES ('first', TIMESTAMP '2025-06-24'), ('all', 'infinity')) runs(seen, sees_before)
    JOIN inventory_loads s ON _loaded_at < sees_before AND _replaced_at >= sees_before
), refreshed AS (
    SELECT 'fct_inventory_history' AS table_name, * FROM states
    UNION ALL SELECT 'fct_inventory_snapshots', * FROM states WHERE is_latest
), kept AS (
    SELECT * FROM refreshed
    WHERE seen = 'first' OR snapshot_date >= '2025-06-28'
    QUALIFY seen = min(seen) OVER (PARTITION BY table_name, snapshot_date)
)
SELECT
    table_name, warehouse_id, product_code, snapshot_date,
    if(b.seen IS NULL, 'added', if(a.seen IS NULL, 'removed', 'corrected')) AS change,
    b.quantity_available AS available_before, a.quantity_available AS available_after,
    b.inventory_value AS value_before, a.inventory_value AS value_after,
    b.stock_status AS status_before, a.stock_status AS status_after
FROM kept b
FULL JOIN (SELECT * FROM refreshed WHERE seen = 'all') a
    USING (table_name, warehouse_id, product_code, snapshot_date)
WHERE available_before IS DISTINCT FROM available_after
    OR value_before IS DISTINCT FROM value_after
    OR status_before IS DISTINCT FROM status_after
