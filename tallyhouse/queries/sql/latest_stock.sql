SELECT DISTINCT ON (warehouse_id, product_code) * FROM stg_inventory ORDER BY snapshot_date DESC
