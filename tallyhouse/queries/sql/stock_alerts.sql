SELECT
    s.warehouse_id, s.product_code, s.snapshot_date, s.stock_status, s.quantity_available,
    s.reorder_point, s.reorder_quantity, p.product_name, p.is_active,
    s.reorder_quantity * p.unit_cost AS reorder_cost,
    ifnull(sum(other.quantity_available), 0)::BIGINT AS available_elsewhere
FROM latest_stock s
LEFT JOIN stg_erp_products p ON p.product_code = s.product_code
LEFT JOIN latest_stock other
    ON other.product_code = s.product_code AND other.warehouse_id <> s.warehouse_id
    AND other.quantity_available > 0
WHERE s.stock_status <> 'in_stock'
GROUP BY ALL
