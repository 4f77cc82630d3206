SELECT
    *,
    captured_amount - amount_paid AS difference,
    CASE
        WHEN amount_paid IS NULL THEN 'unknown_invoice'
        WHEN difference > 0 THEN 'over_collected'
        WHEN difference < 0 THEN 'under_collected'
    END AS issue
FROM (
    SELECT
        ifnull(i.invoice_id, p.invoice_id) AS invoice_id,
        i.invoice_status,
        if(i.invoice_id IS NULL, NULL, ifnull(i.amount_paid, 0)) AS amount_paid,
        count(p.payment_id) AS payments,
        ifnull(sum(p.amount), 0) AS captured_amount
    FROM stg_invoices i
    FULL JOIN (
        SELECT * FROM stg_payments
        WHERE invoice_id IS NOT NULL AND payment_status IN ('succeeded', 'refunded')
    ) p ON p.invoice_id = i.invoice_id
    GROUP BY ALL
)
WHERE issue IS NOT NULL
