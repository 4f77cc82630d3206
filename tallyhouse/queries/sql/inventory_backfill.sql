SELECT
    a.snapshot_date,
    count(b.snapshot_date) AS rows_before,
    count() AS rows_after,
    count(b.snapshot_date) FILTER (
        a.quantity_on_hand IS DISTINCT FROM b.quantity_on_hand
        OR a.quantity_reserved IS DISTINCT FROM b.quantity_reserved
        OR a.unit_cost IS DISTINCT FROM b.unit_cost
    ) AS rows_changed,
    ifnull(sum(b.inventory_value), 0) AS value_before,
    ifnull(sum(a.inventory_value), 0) AS value_after
FROM stg_inventory a
LEFT JOIN inventory_loads b
    ON b.warehouse_id = a.warehouse_id AND b.product_code = a.product_code
    AND b.snapshot_date = a.snapshot_date
    AND b._loaded_at < '2025-06-24' AND b._replaced_at >= '2025-06-24'
GROUP BY a.snapshot_date
HAVING max(a._loaded_at) >= '2025-06-24'
