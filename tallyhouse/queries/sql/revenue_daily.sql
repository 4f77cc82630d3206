SELECT d.*, extra.* EXCLUDE (order_date)
FROM stream_revenue_daily d
JOIN (
    SELECT
        order_date,
        count(DISTINCT s.customer_id) AS unique_customers,
        sum(o.total_units)::BIGINT AS units_sold,
        avg(s.total_price) AS avg_order_value
    FROM sales s
    JOIN orders_with_items o USING (order_id)
    GROUP BY order_date
) extra ON extra.order_date IS NOT DISTINCT FROM d.revenue_date
