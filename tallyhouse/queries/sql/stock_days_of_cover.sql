SELECT
    stock.*,
    ifnull(sold.units, 0)::BIGINT AS units_28d,
    28 * greatest(stock.quantity_available, 0) / sold.units AS days_of_cover
FROM (
    SELECT
        product_code,
        count() AS warehouses,
        ifnull(sum(quantity_available), 0)::BIGINT AS quantity_available
    FROM latest_stock
    GROUP BY product_code
) stock
LEFT JOIN (
    SELECT sku, sum(quantity) AS units
    FROM stg_order_items
    JOIN sales USING (order_id)
    WHERE quantity > 0 AND order_date BETWEEN '2025-06-03' AND '2025-06-30'
    GROUP BY sku
) sold ON sold.sku = stock.product_code
