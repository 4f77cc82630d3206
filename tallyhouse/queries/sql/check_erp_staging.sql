SELECT *, failures = 0 AS passed
FROM (
    SELECT 'stg_erp_products', 'product_code', 'unique', count()
        FROM (SELECT product_code FROM stg_erp_products GROUP BY 1 HAVING count(product_code) > 1)
    UNION ALL SELECT 'stg_erp_products', 'product_code', 'not_null', count()
        FROM stg_erp_products WHERE product_code IS NULL
    UNION ALL SELECT 'stg_erp_products', 'unit_cost', 'expression', count()
        FROM stg_erp_products WHERE unit_cost <= 0
    UNION ALL SELECT 'stg_erp_products', 'list_price', 'expression', count()
        FROM stg_erp_products WHERE list_price <= 0
    UNION ALL SELECT 'stg_inventory', 'product_code', 'not_null', count()
        FROM stg_inventory WHERE product_code IS NULL
    UNION ALL SELECT 'stg_inventory', 'warehouse_id', 'not_null', count()
        FROM stg_inventory WHERE warehouse_id IS NULL
    UNION ALL SELECT 'stg_inventory', 'snapshot_date', 'not_null', count()
        FROM stg_inventory WHERE snapshot_date IS NULL
    UNION ALL SELECT 'stg_inventory', 'quantity_on_hand', 'expression', count()
        FROM stg_inventory WHERE quantity_on_hand < 0
    UNION ALL SELECT 'stg_inventory', 'quantity_available', 'expression', count()
        FROM stg_inventory WHERE quantity_available < 0
    UNION ALL SELECT 'stg_suppliers', 'supplier_id', 'unique', count()
        FROM (SELECT supplier_id FROM stg_suppliers GROUP BY 1 HAVING count(supplier_id) > 1)
    UNION ALL SELECT 'stg_suppliers', 'supplier_id', 'not_null', count()
        FROM stg_suppliers WHERE supplier_id IS NULL
) results(table_name, column_name, check_name, failures)
