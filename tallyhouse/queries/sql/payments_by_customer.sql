SELECT
    c.customer_id, c.email, c.created_at AS customer_created_at,
    count(p.payment_id) AS total_payments,
    count() FILTER (p.payment_status = 'succeeded') AS successful_payments,
    ifnull(sum(p.amount) FILTER (p.payment_status = 'succeeded'), 0) AS lifetime_value,
    min(p.created_at) AS first_payment_at,
    max(p.created_at) AS last_payment_at
FROM stg_pay_customers c
LEFT JOIN stg_payments p ON p.customer_id = c.customer_id
GROUP BY ALL
