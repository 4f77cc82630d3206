SELECT *, failures = 0 AS passed
FROM (
    SELECT 'stg_orders', 'order_id', 'unique', count()
        FROM (SELECT order_id FROM stg_orders GROUP BY 1 HAVING count(order_id) > 1)
    UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', count()
        FROM stg_orders WHERE order_id IS NULL
    UNION ALL SELECT 'stg_orders', 'order_status', 'accepted_values', count()
        FROM stg_orders
        WHERE order_status NOT IN ('open', 'closed', 'cancelled', 'archived')
    UNION ALL SELECT 'stg_orders', 'total_price', 'expression', count()
        FROM stg_orders WHERE total_price < 0
    UNION ALL SELECT 'stg_customers', 'customer_id', 'unique', count()
        FROM (SELECT customer_id FROM stg_customers GROUP BY 1 HAVING count(customer_id) > 1)
    UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', count()
        FROM stg_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_customers', 'email', 'not_null', count()
        FROM stg_customers WHERE email IS NULL
    UNION ALL SELECT 'stg_products', 'product_id', 'unique', count()
        FROM (SELECT product_id FROM stg_products GROUP BY 1 HAVING count(product_id) > 1)
    UNION ALL SELECT 'stg_products', 'product_id', 'not_null', count()
        FROM stg_products WHERE product_id IS NULL
    UNION ALL SELECT 'stg_products', 'product_status', 'accepted_values', count()
        FROM stg_products
        WHERE product_status NOT IN ('active', 'archived', 'draft')
    UNION ALL SELECT 'stg_order_items', 'order_item_id', 'unique', count()
        FROM (SELECT order_item_id FROM stg_order_items GROUP BY 1 HAVING count(order_item_id) > 1)
    UNION ALL SELECT 'stg_order_items', 'order_item_id', 'not_null', count()
        FROM stg_order_items WHERE order_item_id IS NULL
    UNION ALL SELECT 'stg_order_items', 'order_id', 'not_null', count()
        FROM stg_order_items WHERE order_id IS NULL
    UNION ALL SELECT 'stg_order_items', 'order_id', 'relationships', count()
        FROM stg_order_items c
        ANTI JOIN stg_orders p ON p.order_id = c.order_id
        WHERE c.order_id IS NOT NULL
    UNION ALL SELECT 'stg_order_items', 'quantity', 'expression', count()
        FROM stg_order_items WHERE quantity <= 0
    UNION ALL SELECT 'stg_order_items', 'unit_price', 'expression', count()
        FROM stg_order_items WHERE unit_price < 0
) results(table_name, column_name, check_name, failures)
