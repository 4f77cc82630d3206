-- Every column of the churn prediction but the learned one.
SELECT
    customer_id,
    count(*) FILTER (order_date < '2025-04-02') AS prior_orders,
    DATE '2025-04-02' - max(order_date) FILTER (order_date < '2025-04-02') AS recency_days,
    NOT bool_or(order_date BETWEEN '2025-04-02' AND '2025-06-30') AS churned
FROM customer_sales
GROUP BY customer_id
HAVING prior_orders > 0
