WITH pair_days AS (
    SELECT
        warehouse_id, product_code,
        unnest(generate_series(
            min(snapshot_date), (SELECT max(snapshot_date) FROM stg_inventory), INTERVAL 1 DAY
        ))::DATE AS stock_date
    FROM stg_inventory
    GROUP BY warehouse_id, product_code
)
SELECT
    d.stock_date, d.warehouse_id, p.category_code,
    count() AS products,
    count() FILTER (s.snapshot_date < d.stock_date) AS carried_products,
    ifnull(sum(s.quantity_on_hand), 0)::BIGINT AS quantity_on_hand,
    ifnull(sum(s.inventory_value), 0) AS inventory_value
FROM pair_days d
ASOF JOIN stg_inventory s
    ON s.warehouse_id = d.warehouse_id AND s.product_code = d.product_code
    AND d.stock_date >= s.snapshot_date
LEFT JOIN stg_erp_products p ON p.product_code = d.product_code
GROUP BY ALL
