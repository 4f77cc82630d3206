WITH arrivals(table_name, stamp) AS (
    SELECT 'shop_customers', _fivetran_synced FROM shop_customers
    UNION ALL SELECT 'shop_orders', _fivetran_synced FROM shop_orders
    UNION ALL SELECT 'shop_order_line', _fivetran_synced FROM shop_order_line
    UNION ALL SELECT 'shop_products', _fivetran_synced FROM shop_products
    UNION ALL SELECT 'pay_customers', _fivetran_synced FROM pay_customers
    UNION ALL SELECT 'pay_payments', _fivetran_synced FROM pay_payments
    UNION ALL SELECT 'pay_invoices', _fivetran_synced FROM pay_invoices
    UNION ALL SELECT 'erp_products', _batch_loaded_at FROM erp_products
    UNION ALL SELECT 'erp_inventory_snapshots', _batch_loaded_at FROM erp_inventory_snapshots
    UNION ALL SELECT 'erp_suppliers', _batch_loaded_at FROM erp_suppliers
), daily AS (
    SELECT table_name, stamp::DATE AS load_date, count(*) AS n FROM arrivals GROUP BY ALL
), days AS (
    SELECT
        table_name, date_day AS load_date, daily.load_date AS last_load,
        if(date_day = daily.load_date, n, 0) AS rows_loaded,
        if(date_day = daily.load_date, 1, loads / (daily.load_date - first_load + 1)) AS chance
    FROM calendar
    JOIN (
        SELECT
            *, lead(load_date, 1, 'infinity') OVER arrival AS next_load,
            min(load_date) OVER arrival AS first_load, count(*) OVER arrival AS loads
        FROM daily WINDOW arrival AS (PARTITION BY table_name ORDER BY load_date)
    ) daily ON date_day >= daily.load_date AND date_day < next_load
    WHERE date_day < '2025-07-01'
), baselines AS (
    SELECT days.*, list_median(max_by(n, daily.load_date, 4)) AS usual_rows
    FROM days
    JOIN daily ON daily.table_name = days.table_name AND daily.load_date < days.load_date
        AND dayofweek(daily.load_date) = dayofweek(days.load_date)
    GROUP BY days.table_name, days.load_date, last_load, rows_loaded, chance
)
SELECT
    table_name, load_date, usual_rows, rows_loaded,
    CASE
        WHEN rows_loaded = 0 THEN 'missing'
        WHEN rows_loaded < usual_rows / 2 THEN 'low'
        WHEN rows_loaded > usual_rows * 2 THEN 'high'
    END AS anomaly
FROM (
    SELECT *, sum(usual_rows) OVER spell * chance AS expected
    FROM baselines WINDOW spell AS (PARTITION BY table_name, last_load, rows_loaded)
)
WHERE anomaly IS NOT NULL AND abs(rows_loaded - expected) > 4 * sqrt(expected)
