SELECT *
FROM fct_inventory_history
SEMI JOIN latest_stock USING (warehouse_id, product_code, snapshot_date)
