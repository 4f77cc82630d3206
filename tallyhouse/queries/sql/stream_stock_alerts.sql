WITH standings AS (
    SELECT DISTINCT
        warehouse_id, product_code, _loaded_at AS loaded_at,
        max({
            day: snapshot_date, loaded_at: _loaded_at,
            status: stock_status, available: quantity_available
        }) OVER (PARTITION BY warehouse_id, product_code ORDER BY _loaded_at) AS report
    FROM inventory_loads
)
SELECT
    warehouse_id, product_code, loaded_at,
    report.day AS snapshot_date,
    lag(report.status, 1, 'in_stock')
        OVER (PARTITION BY warehouse_id, product_code ORDER BY loaded_at) AS previous_status,
    report.status AS stock_status,
    report.available AS quantity_available
FROM standings
QUALIFY stock_status <> previous_status
