-- The measures that customer segments are learned from.
SELECT
    customer_id,
    greatest(DATE '2025-07-01' - max(order_date), 0) AS recency_days,
    count(*) AS frequency,
    sum(greatest(total_price, 0)) AS spend
FROM customer_sales
GROUP BY customer_id
