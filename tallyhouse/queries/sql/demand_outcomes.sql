-- Every column of the demand forecast but the learned one.
SELECT
    sku AS product_code,
    DATE '2025-06-03' + 7 * week::INT AS week_start,
    sum(if(order_date BETWEEN '2025-05-27' AND '2025-06-02', quantity, 0)) AS last_week_units,
    sum(if(order_date - DATE '2025-06-03' - 7 * week BETWEEN 0 AND 6, quantity, 0)) AS actual_units
FROM (SELECT *, unnest([0, 1, 2, 3]) AS week FROM stg_order_items JOIN sales USING (order_id))
WHERE quantity > 0 AND sku IN (SELECT product_code FROM erp_products)
GROUP BY sku, week
HAVING min(order_date) < '2025-06-03'
