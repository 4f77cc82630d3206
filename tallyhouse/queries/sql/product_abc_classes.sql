WITH earners AS (
    SELECT p.product_code, p.category_code, sum(i.net_amount) AS revenue
    FROM stg_order_items i
    JOIN sales s ON s.order_id = i.order_id
    JOIN stg_erp_products p ON p.product_code = i.sku
    GROUP BY ALL
    HAVING revenue > 0
)
SELECT
    * EXCLUDE (so_far, overall),
    so_far / overall AS cumulative_share,
    CASE
        WHEN (so_far - revenue) * 100 < overall * 80 THEN 'A'
        WHEN (so_far - revenue) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        *,
        row_number() OVER (ORDER BY revenue DESC, product_code) AS revenue_rank,
        row_number() OVER (PARTITION BY category_code ORDER BY revenue DESC, product_code)
            AS category_rank,
        sum(revenue) OVER (ORDER BY revenue DESC, product_code) AS so_far,
        sum(revenue) OVER () AS overall
    FROM earners
)
