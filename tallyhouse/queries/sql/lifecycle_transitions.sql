WITH customer_months AS (
    SELECT
        customer_id, created_at,
        unnest(generate_series(DATE '2023-01-01', DATE '2025-07-01', INTERVAL 1 MONTH)) AS as_of
    FROM stg_customers
), states AS (
    SELECT
        c.customer_id, c.as_of,
        CASE
            WHEN c.created_at >= c.as_of THEN 'new'
            WHEN max(o.created_at) IS NULL THEN 'no_orders'
            WHEN max(o.created_at) >= c.as_of - INTERVAL 90 DAY THEN 'active'
            WHEN max(o.created_at) >= c.as_of - INTERVAL 365 DAY THEN 'at_risk'
            ELSE 'churned'
        END AS to_state
    FROM customer_months c
    LEFT JOIN stg_orders o ON o.customer_id = c.customer_id AND o.created_at < c.as_of
    GROUP BY c.customer_id, c.as_of, c.created_at
)
SELECT as_of::DATE AS as_of, from_state, to_state, count() AS customers
FROM (
    SELECT *, lag(to_state) OVER (PARTITION BY customer_id ORDER BY as_of) AS from_state
    FROM states
)
WHERE from_state IS NOT NULL AND to_state <> 'new'
GROUP BY ALL
