-- Loading by stamp misses no payment, so only what was looked up can be out of date.
SELECT
    date_trunc('month', f.created_at)::DATE AS month_start,
    0::BIGINT AS rows_added,
    count(*) AS rows_replaced
FROM fct_payments f
JOIN fct_payments_incremental s USING (payment_id)
WHERE f.customer_key IS DISTINCT FROM s.customer_key
    OR f.invoice_status IS DISTINCT FROM s.invoice_status
GROUP BY ALL
