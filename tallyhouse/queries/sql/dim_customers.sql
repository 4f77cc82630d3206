SELECT
    k.customer_key, k.customer_id, o.email, o.full_name, o.country_code,
    o.shop_created_at AS customer_created_at,
    ifnull(p.total_payments, 0) AS total_payments,
    ifnull(p.successful_payments, 0) AS successful_payments,
    ifnull(p.lifetime_value, 0) AS payments_lifetime_value,
    p.first_payment_at, p.last_payment_at,
    ifnull(o.total_orders, 0) AS total_orders,
    ifnull(o.completed_orders, 0) AS completed_orders,
    ifnull(o.net_revenue, 0) AS orders_net_revenue,
    o.avg_order_value, o.first_order_at, o.last_order_at, o.customer_lifespan_days,
    if(p.lifetime_value >= 1000, 'high', if(p.lifetime_value >= 100, 'medium', 'low'))
        AS customer_tier,
    CASE
        WHEN o.last_order_at >= '2025-04-02' THEN 'active'
        WHEN o.last_order_at >= '2024-07-01' THEN 'at_risk'
        WHEN o.total_orders > 0 THEN 'churned'
        ELSE 'no_orders'
    END AS customer_lifecycle
FROM known_customers k
LEFT JOIN customer_orders_summary o ON o.customer_id = k.customer_id
LEFT JOIN payments_by_customer p ON p.customer_id = k.customer_id
