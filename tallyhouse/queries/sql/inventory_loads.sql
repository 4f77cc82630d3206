-- Each distinct delivery of a day's stock count, and when the next one replaced it.
SELECT
    * RENAME (_batch_loaded_at AS _loaded_at),
    quantity_on_hand - quantity_reserved AS quantity_available,
    quantity_on_hand * unit_cost AS inventory_value,
    if(quantity_available <= 0, 'out_of_stock',
        if(quantity_available <= reorder_point, 'low_stock', 'in_stock')) AS stock_status,
    lead(_batch_loaded_at, 1, 'infinity') OVER arrival AS _replaced_at
FROM (SELECT DISTINCT * FROM erp_inventory_snapshots)
WINDOW arrival AS (
    PARTITION BY warehouse_id, product_code, snapshot_date ORDER BY _batch_loaded_at
)
