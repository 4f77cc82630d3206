SELECT *, failures = 0 AS passed
FROM (
    SELECT 'fct_orders', 'order_id', 'unique', count()
        FROM (SELECT order_id FROM fct_orders GROUP BY 1 HAVING count(order_id) > 1)
    UNION ALL SELECT 'fct_orders', 'order_id', 'not_null', count()
        FROM fct_orders WHERE order_id IS NULL
    UNION ALL SELECT 'fct_orders', 'customer_key', 'not_null', count()
        FROM fct_orders WHERE customer_key IS NULL
    UNION ALL SELECT 'fct_orders', 'customer_key', 'relationships', count()
        FROM fct_orders c
        ANTI JOIN known_customers p ON p.customer_key = c.customer_key
        WHERE c.customer_key IS NOT NULL
    UNION ALL SELECT 'fct_orders', 'order_date_key', 'not_null', count()
        FROM fct_orders WHERE order_date_key IS NULL
    UNION ALL SELECT 'fct_orders', 'order_date_key', 'relationships', count()
        FROM fct_orders c
        ANTI JOIN calendar p ON p.date_day = c.order_date_key
        WHERE c.order_date_key IS NOT NULL
    UNION ALL SELECT 'fct_orders', 'order_status', 'accepted_values', count()
        FROM fct_orders
        WHERE order_status NOT IN ('open', 'closed', 'cancelled', 'archived')
    UNION ALL SELECT 'fct_orders', 'total_price', 'expression', count()
        FROM fct_orders WHERE total_price < 0
    UNION ALL SELECT 'fct_orders', 'total_discount', 'expression', count()
        FROM fct_orders WHERE total_discount < 0
    UNION ALL SELECT 'fct_payments', 'payment_id', 'unique', count()
        FROM (SELECT payment_id FROM fct_payments GROUP BY 1 HAVING count(payment_id) > 1)
    UNION ALL SELECT 'fct_payments', 'payment_id', 'not_null', count()
        FROM fct_payments WHERE payment_id IS NULL
    UNION ALL SELECT 'fct_payments', 'customer_key', 'not_null', count()
        FROM fct_payments WHERE customer_key IS NULL
    UNION ALL SELECT 'fct_payments', 'customer_key', 'relationships', count()
        FROM fct_payments c
        ANTI JOIN known_customers p ON p.customer_key = c.customer_key
        WHERE c.customer_key IS NOT NULL
    UNION ALL SELECT 'fct_payments', 'payment_date_key', 'not_null', count()
        FROM fct_payments WHERE payment_date_key IS NULL
    UNION ALL SELECT 'fct_payments', 'payment_date_key', 'relationships', count()
        FROM fct_payments c
        ANTI JOIN calendar p ON p.date_day = c.payment_date_key
        WHERE c.payment_date_key IS NOT NULL
    UNION ALL SELECT 'fct_payments', 'payment_status', 'accepted_values', count()
        FROM fct_payments
        WHERE payment_status NOT IN ('succeeded', 'pending', 'failed', 'canceled', 'refunded')
    UNION ALL SELECT 'fct_payments', 'amount', 'expression', count()
        FROM fct_payments WHERE amount < 0
    UNION ALL SELECT 'fct_payments', 'net_amount', 'expression', count()
        FROM fct_payments WHERE net_amount < 0
) results(table_name, column_name, check_name, failures)
