SELECT
    s.month_start, v.country_code,
    count() AS orders_count,
    sum(s.net) AS net_revenue,
    count(v.valid_from) FILTER (v.country_code IS DISTINCT FROM n.country_code) AS moved_orders
FROM sales s
ASOF LEFT JOIN stream_customer_history v
    ON v.customer_id = s.customer_id AND s.created_at >= v.valid_from
LEFT JOIN stream_customer_history n ON n.customer_id = s.customer_id AND n.valid_to IS NULL
WHERE s.created_at IS NOT NULL
GROUP BY ALL
