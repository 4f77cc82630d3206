SELECT *, succeeded / payments AS success_rate, captured_amount - refunded_amount AS net_amount
FROM (
    SELECT
        date_trunc('month', p.created_at)::DATE AS month_start, i.invoice_status, i.currency,
        count() AS payments,
        count() FILTER (p.payment_status = 'succeeded') AS succeeded,
        count() FILTER (p.payment_status = 'failed') AS failed,
        count() FILTER (p.amount_refunded > 0) AS with_refund,
        ifnull(sum(p.amount) FILTER (p.captured), 0) AS captured_amount,
        ifnull(sum(p.amount_refunded) FILTER (p.captured), 0) AS refunded_amount
    FROM (SELECT *, payment_status IN ('succeeded', 'refunded') AS captured FROM stg_payments) p
    LEFT JOIN stg_invoices i ON i.invoice_id = p.invoice_id
    GROUP BY ALL
)
