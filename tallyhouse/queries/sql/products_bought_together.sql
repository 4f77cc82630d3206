WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (
        SELECT DISTINCT order_id, product_id
        FROM stg_order_items
        SEMI JOIN sales USING (order_id)
        WHERE quantity > 0 AND product_id IS NOT NULL
    )
)
SELECT
    *,
    pair_orders / orders_a AS confidence_a_to_b,
    pair_orders / orders_b AS confidence_b_to_a,
    pair_orders * (SELECT count(DISTINCT order_id) FROM entries) / (orders_a * orders_b) AS lift
FROM (
    SELECT
        a.product_id AS product_a, b.product_id AS product_b, count() AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b
    FROM entries a
    JOIN entries b ON b.order_id = a.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
WHERE pair_orders >= 3
