SELECT
    order_id, customer_id, order_status, total_price,
    line_items_count, total_units, items_net_amount
FROM orders_with_items
