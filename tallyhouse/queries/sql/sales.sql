-- The orders that count towards revenue.
SELECT
    *,
    created_at::DATE AS order_date,
    date_trunc('month', created_at)::DATE AS month_start,
    coalesce(total_price, 0) - coalesce(total_discount, 0) AS net
FROM stg_orders
WHERE order_status <> 'cancelled'
