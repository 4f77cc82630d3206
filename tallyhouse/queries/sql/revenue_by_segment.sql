SELECT
    grain,
    date_trunc(grain, s.created_at)::DATE AS period_start,
    ifnull(c.customer_tier, 'unknown') AS customer_tier,
    c.country_code,
    count() AS orders_count,
    count(DISTINCT s.customer_id) AS unique_customers,
    ifnull(sum(s.total_price), 0) AS gross_revenue,
    sum(s.net) AS net_revenue
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM sales WHERE created_at IS NOT NULL) s
LEFT JOIN dim_customers c ON c.customer_id = s.customer_id
GROUP BY ALL
