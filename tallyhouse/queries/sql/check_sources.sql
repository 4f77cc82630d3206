-- Each key's last load, with its copies.
WITH customers AS (
    SELECT * FROM shop_customers
    QUALIFY _fivetran_synced = max(_fivetran_synced) OVER (PARTITION BY id)
), orders AS (
    SELECT * FROM shop_orders
    QUALIFY _fivetran_synced = max(_fivetran_synced) OVER (PARTITION BY id)
), lines AS (
    SELECT * FROM shop_order_line
    QUALIFY _fivetran_synced = max(_fivetran_synced) OVER (PARTITION BY id)
), payments AS (
    SELECT * FROM pay_payments
    QUALIFY _fivetran_synced = max(_fivetran_synced) OVER (PARTITION BY id)
), invoices AS (
    SELECT * FROM pay_invoices
    QUALIFY _fivetran_synced = max(_fivetran_synced) OVER (PARTITION BY id)
), products AS (
    SELECT * FROM erp_products
    QUALIFY _batch_loaded_at = max(_batch_loaded_at) OVER (PARTITION BY product_code)
), inventory AS (
    SELECT * FROM erp_inventory_snapshots
    QUALIFY _batch_loaded_at = max(_batch_loaded_at)
        OVER (PARTITION BY warehouse_id, product_code, snapshot_date)
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'shop_customers', 'id', 'unique', count()
        FROM (SELECT id FROM customers GROUP BY 1 HAVING count(id) > 1)
    UNION ALL SELECT 'shop_customers', 'id', 'not_null', count()
        FROM customers WHERE id IS NULL
    UNION ALL SELECT 'shop_customers', 'email', 'not_null', count()
        FROM customers WHERE email IS NULL
    UNION ALL SELECT 'shop_orders', 'id', 'unique', count()
        FROM (SELECT id FROM orders GROUP BY 1 HAVING count(id) > 1)
    UNION ALL SELECT 'shop_orders', 'id', 'not_null', count()
        FROM orders WHERE id IS NULL
    UNION ALL SELECT 'shop_order_line', 'id', 'unique', count()
        FROM (SELECT id FROM lines GROUP BY 1 HAVING count(id) > 1)
    UNION ALL SELECT 'shop_order_line', 'id', 'not_null', count()
        FROM lines WHERE id IS NULL
    UNION ALL SELECT 'shop_order_line', 'order_id', 'not_null', count()
        FROM lines WHERE order_id IS NULL
    UNION ALL SELECT 'shop_order_line', 'order_id', 'relationships', count()
        FROM lines c
        ANTI JOIN shop_orders p ON p.id = c.order_id
        WHERE c.order_id IS NOT NULL
    UNION ALL SELECT 'shop_products', 'id', 'unique', count()
        FROM (SELECT id FROM shop_products GROUP BY 1 HAVING count(id) > 1)
    UNION ALL SELECT 'shop_products', 'id', 'not_null', count()
        FROM shop_products WHERE id IS NULL
    UNION ALL SELECT 'pay_customers', 'id', 'unique', count()
        FROM (SELECT id FROM pay_customers GROUP BY 1 HAVING count(id) > 1)
    UNION ALL SELECT 'pay_customers', 'id', 'not_null', count()
        FROM pay_customers WHERE id IS NULL
    UNION ALL SELECT 'pay_payments', 'id', 'unique', count()
        FROM (SELECT id FROM payments GROUP BY 1 HAVING count(id) > 1)
    UNION ALL SELECT 'pay_payments', 'id', 'not_null', count()
        FROM payments WHERE id IS NULL
    UNION ALL SELECT 'pay_payments', 'customer_id', 'not_null', count()
        FROM payments WHERE customer_id IS NULL
    UNION ALL SELECT 'pay_payments', 'customer_id', 'relationships', count()
        FROM payments c
        ANTI JOIN pay_customers p ON p.id = c.customer_id
        WHERE c.customer_id IS NOT NULL
    UNION ALL SELECT 'pay_invoices', 'id', 'unique', count()
        FROM (SELECT id FROM invoices GROUP BY 1 HAVING count(id) > 1)
    UNION ALL SELECT 'pay_invoices', 'id', 'not_null', count()
        FROM invoices WHERE id IS NULL
    UNION ALL SELECT 'pay_invoices', 'customer_id', 'not_null', count()
        FROM invoices WHERE customer_id IS NULL
    UNION ALL SELECT 'pay_invoices', 'customer_id', 'relationships', count()
        FROM invoices c
        ANTI JOIN pay_customers p ON p.id = c.customer_id
        WHERE c.customer_id IS NOT NULL
    UNION ALL SELECT 'erp_products', 'product_code', 'unique', count()
        FROM (SELECT product_code FROM products GROUP BY 1 HAVING count(product_code) > 1)
    UNION ALL SELECT 'erp_products', 'product_code', 'not_null', count()
        FROM products WHERE product_code IS NULL
    UNION ALL SELECT 'erp_products', 'product_id', 'unique', count()
        FROM (SELECT product_id FROM products GROUP BY 1 HAVING count(product_id) > 1)
    UNION ALL SELECT 'erp_products', 'product_id', 'not_null', count()
        FROM products WHERE product_id IS NULL
    UNION ALL SELECT 'erp_inventory_snapshots', 'warehouse_id', 'not_null', count()
        FROM inventory WHERE warehouse_id IS NULL
    UNION ALL SELECT 'erp_inventory_snapshots', 'product_code', 'not_null', count()
        FROM inventory WHERE product_code IS NULL
    UNION ALL SELECT 'erp_inventory_snapshots', 'snapshot_date', 'not_null', count()
        FROM inventory WHERE snapshot_date IS NULL
    UNION ALL SELECT 'erp_suppliers', 'supplier_id', 'unique', count()
        FROM (SELECT supplier_id FROM erp_suppliers GROUP BY 1 HAVING count(supplier_id) > 1)
    UNION ALL SELECT 'erp_suppliers', 'supplier_id', 'not_null', count()
        FROM erp_suppliers WHERE supplier_id IS NULL
) results(table_name, column_name, check_name, failures)
