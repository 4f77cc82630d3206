SELECT
    s.* EXCLUDE (unit_cost, _loaded_at),
    p.product_id, p.product_name, p.category_code, p.brand, p.unit_cost
FROM latest_stock s
LEFT JOIN stg_erp_products p ON p.product_code = s.product_code
