SELECT
    customer_id, total_payments, successful_payments,
    payments_lifetime_value AS lifetime_value, customer_tier
FROM dim_customers
WHERE total_payments > 0
