-- Each distinct delivery of an invoice, and when the next one replaced it.
SELECT
    * REPLACE (
        amount_due * 0.01 AS amount_due, amount_paid * 0.01 AS amount_paid,
        amount_remaining * 0.01 AS amount_remaining
    ) RENAME (
        id AS invoice_id, status AS invoice_status, created AS created_at,
        _fivetran_synced AS _loaded_at
    ),
    lead(_fivetran_synced, 1, 'infinity') OVER arrival AS _replaced_at
FROM (SELECT DISTINCT * FROM pay_invoices)
WINDOW arrival AS (PARTITION BY id ORDER BY _fivetran_synced)
