SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT
        customer_id,
        (DATE '2025-07-01' - max(order_date))::INT AS recency_days,
        count() AS frequency,
        sum(net) AS monetary
    FROM customer_sales
    GROUP BY customer_id
)
