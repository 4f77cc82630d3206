SELECT *
FROM (
    SELECT f.order_id, unnest(if(m.order_id IS NULL, ['missing'], [
        if(m.order_status IS DISTINCT FROM f.order_status, 'order_status', NULL),
        if(m.total_price IS DISTINCT FROM f.total_price, 'total_price', NULL),
        if(m.customer_id IS DISTINCT FROM f.customer_id, 'customer_id', NULL),
        if(m.cancelled_at IS DISTINCT FROM f.cancelled_at, 'cancelled_at', NULL),
        if(m.closed_at IS DISTINCT FROM f.closed_at, 'closed_at', NULL),
        if(m.line_items_count <> f.line_items_count, 'line_items_count', NULL)
    ])) AS issue
    FROM orders_with_items f
    LEFT JOIN orders_after_one_merge m ON m.order_id = f.order_id
)
WHERE issue IS NOT NULL
