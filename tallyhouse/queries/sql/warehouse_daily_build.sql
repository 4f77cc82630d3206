WITH order_batches AS (
    SELECT o.*, r.sees_before
    FROM daily_runs r
    JOIN order_loads o ON o._loaded_at < r.sees_before AND o._replaced_at >= r.sees_before
    WINDOW earlier_runs AS (
        ORDER BY r.sees_before GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier_runs = 0 OR o.updated_at > max(o.updated_at) OVER earlier_runs
), merged_orders AS (
    SELECT DISTINCT ON (order_id) * FROM order_batches ORDER BY sees_before DESC
)
SELECT table_name, row_count, ifnull(total, 0)::DECIMAL(18, 2) AS control_total
FROM (
    SELECT 'stg_payments', count(), sum(amount) FROM stg_payments
    UNION ALL SELECT 'stg_invoices', count(), sum(amount_due) FROM stg_invoices
    UNION ALL SELECT 'stg_inventory', count(), sum(inventory_value) FROM stg_inventory_overwrite
    UNION ALL SELECT 'fct_orders', count(), sum(total_price) FROM merged_orders
    UNION ALL SELECT 'fct_payments', count(), sum(net_amount) FROM fct_payments
    UNION ALL SELECT 'fct_inventory_snapshots', count(), sum(inventory_value)
    FROM fct_inventory_overwrite
) totals(table_name, row_count, total)
