-- Each run writes the latest row per pair; each date holds what its last writer wrote.
SELECT
    md5(p.product_code) AS product_key,
    s.* EXCLUDE (unit_cost, _loaded_at, _replaced_at, sees_before),
    p.unit_cost
FROM (
    SELECT DISTINCT ON (sees_before, warehouse_id, product_code) *
    FROM daily_inventory_batches
    ORDER BY snapshot_date DESC
) s
LEFT JOIN product_loads p
    ON p.product_code = s.product_code
    AND p._loaded_at < s.sees_before AND p._replaced_at >= s.sees_before
QUALIFY s.sees_before = max(s.sees_before) OVER (PARTITION BY s.snapshot_date)
