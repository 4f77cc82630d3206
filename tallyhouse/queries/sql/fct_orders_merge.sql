-- Statuses and totals come from the last batch that held the order, the rest from the first.
SELECT
    f.order_id, k.customer_key, f.customer_id, d.date_day AS order_date_key,
    l.order_status, l.payment_status, l.fulfillment_status, l.total_price, l.total_discount,
    l.updated_at,
    f.cancel_reason, f.subtotal, f.tax, f.shipping, f.created_at, f.cancelled_at, f.closed_at,
    count(i.order_item_id) AS line_items_count,
    ifnull(sum(i.quantity), 0)::BIGINT AS total_units,
    ifnull(sum(i.net_amount), 0) AS items_net_amount,
    count(DISTINCT i.product_id) AS distinct_products
FROM (SELECT DISTINCT ON (order_id) * FROM monthly_order_batches ORDER BY sees_before) f
JOIN (SELECT DISTINCT ON (order_id) * FROM monthly_order_batches ORDER BY sees_before DESC) l
    ON l.order_id = f.order_id
LEFT JOIN known_customers k ON k.customer_id = f.customer_id AND k.known_since < f.sees_before
LEFT JOIN calendar d ON d.date_day = f.created_at::DATE
LEFT JOIN line_loads i
    ON i.order_id = f.order_id AND i._loaded_at < f.sees_before AND i._replaced_at >= f.sees_before
GROUP BY ALL
