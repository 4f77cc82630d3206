SELECT *, ifnull(most_recent >= checked_at - INTERVAL 24 HOUR, false) AS passed
FROM (
    SELECT unnest(['2025-07-01 06:00:00', '2025-07-02 03:00:00'])::TIMESTAMP AS checked_at, *
    FROM (
        SELECT 'dim_customers', '_loaded_at', max(TIMESTAMP '2025-07-01 06:00:00')
        FROM known_customers
        UNION ALL SELECT 'fct_orders', 'created_at', max(created_at) FROM stg_orders
        UNION ALL SELECT 'fct_payments', 'created_at', max(created_at) FROM stg_payments
    ) marts(table_name, column_name, most_recent)
)
