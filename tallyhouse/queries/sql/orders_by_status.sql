SELECT
    date_trunc('month', o.created_at)::DATE AS month_start,
    o.order_status, o.payment_status, s.order_status_label, p.payment_status_label,
    count() AS orders_count,
    ifnull(sum(o.total_price), 0) AS total_price,
    ifnull(sum(o.total_price) FILTER (s.is_revenue), 0) AS recognised_revenue,
    ifnull(sum(o.total_price) FILTER (p.is_successful), 0) AS collected_revenue,
    ifnull(s.is_terminal AND p.is_terminal, false) AS is_settled
FROM stg_orders o
LEFT JOIN ref_order_status s ON s.order_status = o.order_status
LEFT JOIN ref_payment_status p ON p.payment_status = o.payment_status
GROUP BY ALL
