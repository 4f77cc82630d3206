SELECT *, failures = 0 AS passed
FROM (
    SELECT 'dim_customers', 'customer_key', 'unique', count()
        FROM (SELECT customer_key FROM dim_customers GROUP BY 1 HAVING count(customer_key) > 1)
    UNION ALL SELECT 'dim_customers', 'customer_key', 'not_null', count()
        FROM dim_customers WHERE customer_key IS NULL
    UNION ALL SELECT 'dim_customers', 'customer_id', 'unique', count()
        FROM (SELECT customer_id FROM dim_customers GROUP BY 1 HAVING count(customer_id) > 1)
    UNION ALL SELECT 'dim_customers', 'customer_id', 'not_null', count()
        FROM dim_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'dim_customers', 'email', 'not_null', count()
        FROM dim_customers WHERE email IS NULL
    UNION ALL SELECT 'dim_customers', 'customer_tier', 'accepted_values', count()
        FROM dim_customers
        WHERE customer_tier NOT IN ('high', 'medium', 'low')
    UNION ALL SELECT 'dim_customers', 'customer_lifecycle', 'accepted_values', count()
        FROM dim_customers
        WHERE customer_lifecycle NOT IN ('active', 'at_risk', 'churned', 'no_orders')
    UNION ALL SELECT 'dim_customers', 'payments_lifetime_value', 'expression', count()
        FROM dim_customers WHERE payments_lifetime_value < 0
    UNION ALL SELECT 'dim_customers', 'orders_net_revenue', 'expression', count()
        FROM dim_customers WHERE orders_net_revenue < 0
    UNION ALL SELECT 'dim_products', 'product_key', 'unique', count()
        FROM (SELECT product_key FROM dim_products GROUP BY 1 HAVING count(product_key) > 1)
    UNION ALL SELECT 'dim_products', 'product_key', 'not_null', count()
        FROM dim_products WHERE product_key IS NULL
    UNION ALL SELECT 'dim_products', 'product_code', 'unique', count()
        FROM (SELECT product_code FROM dim_products GROUP BY 1 HAVING count(product_code) > 1)
    UNION ALL SELECT 'dim_products', 'product_code', 'not_null', count()
        FROM dim_products WHERE product_code IS NULL
    UNION ALL SELECT 'dim_products', 'gross_margin', 'expression', count()
        FROM dim_products WHERE gross_margin < 0
    UNION ALL SELECT 'dim_products', 'margin_pct', 'expression', count()
        FROM dim_products WHERE margin_pct < 0
    UNION ALL SELECT 'dim_date', 'date_day', 'unique', count()
        FROM (SELECT date_day FROM calendar GROUP BY 1 HAVING count(date_day) > 1)
    UNION ALL SELECT 'dim_date', 'date_day', 'not_null', count()
        FROM calendar WHERE date_day IS NULL
) results(table_name, column_name, check_name, failures)
