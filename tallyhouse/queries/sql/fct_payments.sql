SELECT
    p.*, k.customer_key, d.date_day AS payment_date_key, i.invoice_status,
    p.amount - p.amount_refunded AS net_amount,
    p.payment_status = 'succeeded' AS is_successful,
    p.amount_refunded > 0 AS has_refund
FROM stg_payments p
LEFT JOIN known_customers k ON k.customer_id = p.customer_id
LEFT JOIN stg_invoices i ON i.invoice_id = p.invoice_id
LEFT JOIN calendar d ON d.date_day = p.created_at::DATE
