SELECT
    o.* EXCLUDE (item_count, _loaded_at),
    count(i.order_item_id) AS line_items_count,
    ifnull(sum(i.quantity), 0)::BIGINT AS total_units,
    ifnull(sum(i.net_amount), 0) AS items_net_amount,
    ifnull(sum(i.item_discount), 0) AS items_total_discount,
    count(DISTINCT i.product_id) AS distinct_products
FROM stg_orders o
LEFT JOIN stg_order_items i ON i.order_id = o.order_id
GROUP BY ALL
