-- The percentage is rounded in whole cents, since dividing decimals would give a double.
SELECT
    md5(e.product_code) AS product_key,
    e.* EXCLUDE (product_id, updated_at, _loaded_at),
    e.product_id AS erp_product_id,
    s.product_id AS shop_product_id, s.product_type, s.product_status,
    e.list_price - e.unit_cost AS gross_margin,
    sign(gross_margin) * sign(e.list_price) * 0.01 * (
        (abs(gross_margin * 100)::BIGINT * 20000 + abs(e.list_price * 100)::BIGINT)
        // nullif(abs(e.list_price * 200)::BIGINT, 0)
    ) AS margin_pct
FROM stg_erp_products e
LEFT JOIN stg_products s ON s.product_handle = e.product_code
