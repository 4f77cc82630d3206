SELECT o.* EXCLUDE (items_total_discount), k.customer_key, d.date_day AS order_date_key
FROM orders_with_items o
LEFT JOIN known_customers k ON k.customer_id = o.customer_id
LEFT JOIN calendar d ON d.date_day = o.created_at::DATE
