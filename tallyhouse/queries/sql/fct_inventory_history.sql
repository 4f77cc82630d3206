SELECT md5(p.product_code) AS product_key, s.* EXCLUDE (unit_cost, _loaded_at), p.unit_cost
FROM stg_inventory s
LEFT JOIN stg_erp_products p ON p.product_code = s.product_code
