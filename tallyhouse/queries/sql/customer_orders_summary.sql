SELECT
    c.customer_id, c.email, c.full_name, c.country_code, c.created_at AS shop_created_at,
    count(o.order_id) AS total_orders,
    count() FILTER (o.order_status = 'closed') AS completed_orders,
    count() FILTER (o.order_status = 'cancelled') AS cancelled_orders,
    ifnull(sum(o.total_price), 0) AS gross_revenue,
    ifnull(sum(o.total_discount), 0) AS total_discounts,
    ifnull(sum(o.total_price) - sum(o.total_discount), 0) AS net_revenue,
    avg(o.total_price) AS avg_order_value,
    ifnull(sum(o.total_units), 0)::BIGINT AS total_units_purchased,
    min(o.created_at) AS first_order_at,
    max(o.created_at) AS last_order_at,
    (max(o.created_at)::DATE - min(o.created_at)::DATE)::INT AS customer_lifespan_days
FROM stg_customers c
LEFT JOIN orders_with_items o ON o.customer_id = c.customer_id
GROUP BY ALL
