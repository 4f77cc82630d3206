-- The order fact as first stored on 1 June and then merged with all rows.
WITH stored AS (
    SELECT * FROM order_loads WHERE _loaded_at < '2025-06-01' AND _replaced_at >= '2025-06-01'
), writes AS (
    SELECT *, TIMESTAMP '2025-06-01' AS sees_before FROM stored
    UNION ALL BY NAME
    SELECT *, TIMESTAMP 'infinity' AS sees_before
    FROM stg_orders
    WHERE updated_at > (SELECT max(updated_at) FROM stored)
)
SELECT
    f.order_id, f.customer_id, f.cancelled_at, f.closed_at,
    l.order_status, l.total_price, l.updated_at,
    count(i.order_item_id) AS line_items_count
FROM (SELECT DISTINCT ON (order_id) * FROM writes ORDER BY sees_before) f
JOIN (SELECT DISTINCT ON (order_id) * FROM writes ORDER BY sees_before DESC) l
    ON l.order_id = f.order_id
LEFT JOIN line_loads i
    ON i.order_id = f.order_id AND i._loaded_at < f.sees_before AND i._replaced_at >= f.sees_before
GROUP BY ALL
