SELECT table_name, row_count, ifnull(total, 0)::DECIMAL(18, 2) AS control_total
FROM (
    SELECT 'dim_date', count(), count() FILTER (isodow(date_day) > 5) FROM calendar
    UNION ALL SELECT 'dim_customers', count(), sum(payments_lifetime_value) FROM dim_customers
    UNION ALL SELECT 'dim_products', count(), sum(list_price) FROM dim_products
    UNION ALL SELECT 'fct_orders', count(), sum(items_net_amount) FROM fct_orders
    UNION ALL SELECT 'fct_payments', count(), sum(net_amount) FROM fct_payments
    UNION ALL SELECT 'fct_inventory_snapshots', count(), sum(inventory_value) FROM latest_stock
) totals(table_name, row_count, total)
