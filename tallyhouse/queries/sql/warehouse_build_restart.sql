SELECT
    table_name, status,
    count() AS row_count,
    count(DISTINCT id) AS distinct_ids,
    ifnull(sum(amount), 0) AS total_amount,
    max(changed_at) AS latest_change
FROM (
    SELECT 'fct_orders', order_id, order_status, total_price, updated_at
    FROM orders_after_one_merge
    UNION ALL
    SELECT 'fct_payments', payment_id, payment_status, amount, _loaded_at FROM stg_payments
) facts(table_name, id, status, amount, changed_at)
GROUP BY ALL
