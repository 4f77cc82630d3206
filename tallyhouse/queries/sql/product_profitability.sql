SELECT
    product_code, month_start,
    sum(quantity)::BIGINT AS units,
    sum(line_revenue) AS revenue,
    count() - count(line_cost) AS uncosted_lines,
    ifnull(sum(line_cost), 0) AS cost,
    ifnull(sum(line_revenue - line_cost), 0) AS gross_margin
FROM (
    SELECT
        p.product_code, s.month_start, i.quantity,
        i.quantity * i.unit_price - ifnull(i.item_discount, 0) AS line_revenue,
        i.quantity * v.unit_cost AS line_cost
    FROM stg_order_items i
    JOIN sales s ON s.order_id = i.order_id
    JOIN stg_erp_products p ON p.product_code = i.sku
    JOIN price_as_of v ON v.order_item_id = i.order_item_id
)
WHERE month_start IS NOT NULL AND line_revenue IS NOT NULL
GROUP BY ALL
