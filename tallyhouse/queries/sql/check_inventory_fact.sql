SELECT *, failures = 0 AS passed
FROM (
    SELECT 'fct_inventory_snapshots', 'product_key', 'not_null', count()
        FROM fct_inventory_snapshots WHERE product_key IS NULL
    UNION ALL SELECT 'fct_inventory_snapshots', 'product_key', 'relationships', count()
        FROM fct_inventory_snapshots c
        ANTI JOIN dim_products p ON p.product_key = c.product_key
        WHERE c.product_key IS NOT NULL
    UNION ALL SELECT 'fct_inventory_snapshots', 'product_code', 'not_null', count()
        FROM fct_inventory_snapshots WHERE product_code IS NULL
    UNION ALL SELECT 'fct_inventory_snapshots', 'warehouse_id', 'not_null', count()
        FROM fct_inventory_snapshots WHERE warehouse_id IS NULL
    UNION ALL SELECT 'fct_inventory_snapshots', 'snapshot_date', 'not_null', count()
        FROM fct_inventory_snapshots WHERE snapshot_date IS NULL
    UNION ALL SELECT 'fct_inventory_snapshots', 'stock_status', 'accepted_values', count()
        FROM fct_inventory_snapshots
        WHERE stock_status NOT IN ('in_stock', 'low_stock', 'out_of_stock')
    UNION ALL SELECT 'fct_inventory_snapshots', 'quantity_on_hand', 'expression', count()
        FROM fct_inventory_snapshots WHERE quantity_on_hand < 0
    UNION ALL SELECT 'fct_inventory_snapshots', 'quantity_available', 'expression', count()
        FROM fct_inventory_snapshots WHERE quantity_available < 0
    UNION ALL SELECT 'fct_inventory_snapshots', 'inventory_value', 'expression', count()
        FROM fct_inventory_snapshots WHERE inventory_value < 0
) results(table_name, column_name, check_name, failures)
