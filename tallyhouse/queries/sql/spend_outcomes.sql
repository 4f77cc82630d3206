-- Every column of the customer value prediction but the learned one.
SELECT
    customer_id,
    sum(if(order_date BETWEEN '2025-01-02' AND '2025-04-01', spend, 0)) AS recent_spend,
    sum(if(order_date BETWEEN '2025-04-02' AND '2025-06-30', spend, 0)) AS actual_spend
FROM (SELECT *, greatest(total_price, 0) AS spend FROM customer_sales)
GROUP BY customer_id
HAVING min(order_date) < '2025-04-02'
