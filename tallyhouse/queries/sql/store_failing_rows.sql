SELECT *
FROM (
    SELECT 'stg_orders', 'order_status', 'accepted_values', order_id
        FROM stg_orders
        WHERE order_status NOT IN ('open', 'closed', 'cancelled', 'archived')
    UNION ALL SELECT 'stg_orders', 'total_price', 'expression', order_id
        FROM stg_orders WHERE total_price < 0
    UNION ALL SELECT 'stg_order_items', 'order_id', 'not_null', order_item_id
        FROM stg_order_items WHERE order_id IS NULL
    UNION ALL SELECT 'stg_order_items', 'order_id', 'relationships', order_item_id
        FROM stg_order_items c
        ANTI JOIN stg_orders p ON p.order_id = c.order_id
        WHERE c.order_id IS NOT NULL
    UNION ALL SELECT 'stg_order_items', 'quantity', 'expression', order_item_id
        FROM stg_order_items WHERE quantity <= 0
    UNION ALL SELECT 'stg_order_items', 'unit_price', 'expression', order_item_id
        FROM stg_order_items WHERE unit_price < 0
    UNION ALL SELECT 'stg_payments', 'customer_id', 'not_null', payment_id
        FROM stg_payments WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_payments', 'customer_id', 'relationships', payment_id
        FROM stg_payments c
        ANTI JOIN pay_customers p ON p.id = c.customer_id
        WHERE c.customer_id IS NOT NULL
    UNION ALL SELECT 'stg_payments', 'payment_status', 'accepted_values', payment_id
        FROM stg_payments
        WHERE payment_status NOT IN ('succeeded', 'pending', 'failed', 'canceled', 'refunded')
    UNION ALL SELECT 'stg_payments', 'amount', 'expression', payment_id
        FROM stg_payments WHERE amount < 0
    UNION ALL SELECT 'stg_payments', 'amount_refunded', 'expression', payment_id
        FROM stg_payments WHERE amount_refunded < 0
    UNION ALL SELECT 'stg_invoices', 'customer_id', 'not_null', invoice_id
        FROM stg_invoices WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_invoices', 'customer_id', 'relationships', invoice_id
        FROM stg_invoices c
        ANTI JOIN pay_customers p ON p.id = c.customer_id
        WHERE c.customer_id IS NOT NULL
    UNION ALL SELECT 'stg_invoices', 'invoice_status', 'accepted_values', invoice_id
        FROM stg_invoices
        WHERE invoice_status NOT IN ('draft', 'open', 'paid', 'uncollectible', 'void')
    UNION ALL SELECT 'stg_invoices', 'amount_due', 'expression', invoice_id
        FROM stg_invoices WHERE amount_due < 0
) failures(table_name, column_name, check_name, record_id)
