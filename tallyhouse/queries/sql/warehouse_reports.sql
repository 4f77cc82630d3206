SELECT
    'revenue_by_segment' AS report_name, country_code AS group_name,
    sum(orders_count)::BIGINT AS items, sum(net_revenue) AS total
FROM revenue_by_segment WHERE grain = 'day' GROUP BY ALL
UNION ALL
SELECT
    'cohort_retention_value', strftime(cohort_month, '%Y-%m'), max(cohort_size), sum(net_revenue)
FROM cohort_retention_value GROUP BY ALL
UNION ALL
SELECT 'stock_alerts', warehouse_id::VARCHAR, count(*), ifnull(sum(reorder_cost), 0)
FROM stock_alerts GROUP BY ALL
UNION ALL
SELECT 'margin_by_category', category_code, products, loss_products
FROM margin_by_category WHERE group_level = 'category'
