-- Each distinct delivery of a payment, and when the next one replaced it.
SELECT
    * REPLACE (amount * 0.01 AS amount, amount_refunded * 0.01 AS amount_refunded)
      RENAME (
        id AS payment_id, status AS payment_status, created AS created_at,
        _fivetran_synced AS _loaded_at
    ),
    lead(_fivetran_synced, 1, 'infinity') OVER arrival AS _replaced_at
FROM (SELECT DISTINCT * FROM pay_payments)
WINDOW arrival AS (PARTITION BY id ORDER BY _fivetran_synced)
