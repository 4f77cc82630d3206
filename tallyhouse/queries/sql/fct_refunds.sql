SELECT
    payment_id, _loaded_at AS recorded_at, date_day AS refund_date_key,
    if(
        known_since < (SELECT min(sees_before) FROM monthly_runs WHERE sees_before > _loaded_at),
        customer_key, NULL
    ) AS customer_key,
    customer_id, invoice_id, amount AS payment_amount, refund_amount,
    amount_refunded AS refunded_to_date, amount_refunded > amount AS exceeds_payment,
    (_loaded_at::DATE - created_at::DATE)::INT AS days_since_payment
FROM (
    SELECT *, amount_refunded - lag(amount_refunded, 1, 0) OVER arrival AS refund_amount
    FROM payment_loads
    WHERE amount_refunded IS NOT NULL
    WINDOW arrival AS (PARTITION BY payment_id ORDER BY _loaded_at)
)
LEFT JOIN known_customers USING (customer_id)
LEFT JOIN calendar ON date_day = _loaded_at::DATE
WHERE refund_amount <> 0
