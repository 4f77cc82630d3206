SELECT
    table_name, last_loaded_at,
    date_diff('microsecond', last_loaded_at, TIMESTAMP '2025-07-01 06:00:00') / 3.6e9 AS age_hours,
    CASE
        WHEN age_hours IS NULL OR age_hours > if(table_name LIKE 'erp%', 48, 24) THEN 'error'
        WHEN age_hours > if(table_name LIKE 'erp%', 26, 12) THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (
    SELECT 'shop_customers', max(_fivetran_synced) FROM shop_customers
    UNION ALL SELECT 'shop_orders', max(_fivetran_synced) FROM shop_orders
    UNION ALL SELECT 'shop_order_line', max(_fivetran_synced) FROM shop_order_line
    UNION ALL SELECT 'shop_products', max(_fivetran_synced) FROM shop_products
    UNION ALL SELECT 'pay_customers', max(_fivetran_synced) FROM pay_customers
    UNION ALL SELECT 'pay_payments', max(_fivetran_synced) FROM pay_payments
    UNION ALL SELECT 'pay_invoices', max(_fivetran_synced) FROM pay_invoices
    UNION ALL SELECT 'erp_products', max(_batch_loaded_at) FROM erp_products
    UNION ALL SELECT 'erp_inventory_snapshots', max(_batch_loaded_at) FROM erp_inventory_snapshots
    UNION ALL SELECT 'erp_suppliers', max(_batch_loaded_at) FROM erp_suppliers
) feeds(table_name, last_loaded_at)
