SELECT
    customer_id,
    if(customer_created_at >= '2025-06-28', email, NULL) AS email,
    if(customer_created_at >= '2025-06-28', total_orders, 0) AS total_orders,
    total_payments, payments_lifetime_value, customer_tier
FROM dim_customers
WHERE customer_created_at >= '2025-06-28' OR customer_id IN (SELECT id FROM pay_customers)
