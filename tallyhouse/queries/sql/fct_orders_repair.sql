WITH drifted AS (
    SELECT * EXCLUDE (is_stored)
    FROM (
        SELECT *, false AS is_stored FROM fct_orders
        UNION ALL BY NAME
        SELECT *, true AS is_stored FROM fct_orders_merge
    )
    GROUP BY ALL
    HAVING NOT bool_or(is_stored)
)
SELECT
    date_trunc('month', d.created_at)::DATE AS month_start,
    count(*) - count(s.order_id) AS rows_added,
    count(s.order_id) AS rows_replaced
FROM drifted d
LEFT JOIN fct_orders_merge s ON s.order_id = d.order_id
GROUP BY ALL
