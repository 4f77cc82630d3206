WITH reports AS (
    SELECT
        *,
        count(*) FILTER (quantity_available > 0) OVER in_time AS spell,
        lead(snapshot_date) OVER in_time AS next_date
    FROM stg_inventory
    WHERE quantity_available IS NOT NULL
    WINDOW in_time AS (PARTITION BY warehouse_id, product_code ORDER BY snapshot_date)
)
SELECT
    warehouse_id, product_code,
    min(snapshot_date) AS start_date,
    max(snapshot_date) AS end_date,
    count() AS snapshots,
    (end_date - start_date + 1)::INT AS duration_days,
    last(next_date ORDER BY snapshot_date) AS restocked_on
FROM reports
WHERE quantity_available <= 0
GROUP BY warehouse_id, product_code, spell
