SELECT
    order_date AS revenue_date,
    count() AS orders_count,
    sum(total_price) AS gross_revenue,
    sum(total_discount) AS total_discounts,
    gross_revenue - total_discounts AS net_revenue
FROM sales
GROUP BY order_date
