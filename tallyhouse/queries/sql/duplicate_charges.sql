SELECT
    payment_id, customer_id, invoice_id, amount, created_at,
    lag(payment_id) OVER alike AS repeats_payment_id,
    epoch(created_at - lag(created_at) OVER alike) AS seconds_later,
    greatest(amount - ifnull(amount_refunded, 0), 0) AS unrefunded
FROM stg_payments
WHERE payment_status IN ('succeeded', 'refunded')
    AND amount > 0 AND customer_id IS NOT NULL AND created_at IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, invoice_id, amount ORDER BY created_at, payment_id)
QUALIFY seconds_later <= 15 * 60
