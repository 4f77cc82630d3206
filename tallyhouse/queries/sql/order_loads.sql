-- Each distinct delivery of an order, and when the next one replaced it.
SELECT
    * RENAME (
        id AS order_id, status AS order_status, financial_status AS payment_status,
        subtotal_price AS subtotal, total_tax AS tax, total_shipping_price_set AS shipping,
        total_discounts AS total_discount, total_line_items_price AS item_count,
        _fivetran_synced AS _loaded_at
    ),
    lead(_fivetran_synced, 1, 'infinity') OVER arrival AS _replaced_at
FROM (SELECT DISTINCT * FROM shop_orders)
WINDOW arrival AS (PARTITION BY id ORDER BY _fivetran_synced)
