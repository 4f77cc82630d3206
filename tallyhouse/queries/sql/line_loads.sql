-- Each distinct delivery of an order line, and when the next one replaced it.
SELECT
    * EXCLUDE (price, total_discount)
      RENAME (id AS order_item_id, title AS item_title, _fivetran_synced AS _loaded_at),
    price * 0.01 AS unit_price,
    total_discount * 0.01 AS item_discount,
    (quantity * price - total_discount) * 0.01 AS net_amount,
    lead(_fivetran_synced, 1, 'infinity') OVER arrival AS _replaced_at
FROM (SELECT DISTINCT * FROM shop_order_line)
WINDOW arrival AS (PARTITION BY id ORDER BY _fivetran_synced)
