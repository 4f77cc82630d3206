SELECT l.*, v.valid_from, v.list_price, v.unit_cost, l.unit_price - v.list_price AS price_gap
FROM (
    SELECT i.order_item_id, i.order_id, i.sku, o.created_at AS ordered_at, i.unit_price
    FROM stg_order_items i
    LEFT JOIN stg_orders o ON o.order_id = i.order_id
) l
ASOF LEFT JOIN product_versions v ON v.product_code = l.sku AND l.ordered_at >= v.valid_from
