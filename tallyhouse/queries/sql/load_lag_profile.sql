SELECT
    table_name, lag_days::INT AS lag_days,
    count() AS deliveries,
    max(share) AS cumulative_share,
    lag_days > 3 AS beyond_window
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY table_name ORDER BY lag_days) AS share
    FROM (
        SELECT 'shop_orders', min(_loaded_at)::DATE - updated_at::DATE
        FROM order_loads
        WHERE updated_at IS NOT NULL
        GROUP BY order_id, updated_at
        UNION ALL
        SELECT 'erp_inventory_snapshots', _loaded_at::DATE - snapshot_date FROM inventory_loads
    ) lags(table_name, lag_days)
)
GROUP BY table_name, lag_days
