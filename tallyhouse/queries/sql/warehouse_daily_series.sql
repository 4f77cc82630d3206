WITH history AS (
    SELECT * FROM daily_inventory_batches
    QUALIFY sees_before = max(sees_before) OVER (PARTITION BY snapshot_date)
), stock AS (
    SELECT
        snapshot_date AS date_day,
        count(*) AS n,
        count(*) FILTER (quantity_available <= 0) AS gone,
        count(*) FILTER (ifnull(known_since >= sees_before, true)) AS unkeyed,
        sum(inventory_value) AS worth
    FROM history
    LEFT JOIN (
        SELECT product_code, min(_batch_loaded_at) AS known_since FROM erp_products GROUP BY ALL
    ) USING (product_code)
    GROUP BY ALL
)
SELECT
    date_day, ifnull(orders_count, 0) AS orders_count, net_revenue,
    ifnull(units_sold, 0) AS units_sold, ifnull(n, 0) AS stock_rows,
    ifnull(gone, 0) AS out_of_stock_rows, ifnull(unkeyed, 0) AS unkeyed_rows,
    ifnull(worth, 0) AS inventory_value
FROM (SELECT *, revenue_date AS date_day FROM revenue_daily WHERE revenue_date IS NOT NULL)
FULL JOIN stock USING (date_day)
