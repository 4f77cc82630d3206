WITH balances AS (
    SELECT
        product_code, warehouse_id,
        quantity_available - greatest(reorder_point, 0) - 1 AS surplus
    FROM latest_stock
), stacked AS (
    SELECT *, sum(abs(surplus)) OVER largest_first AS top, top - abs(surplus) AS bottom
    FROM balances
    WHERE surplus <> 0
    WINDOW largest_first AS (
        PARTITION BY product_code, sign(surplus) ORDER BY abs(surplus) DESC, warehouse_id
    )
)
SELECT
    product_code, giver.warehouse_id AS from_warehouse_id, taker.warehouse_id AS to_warehouse_id,
    (least(giver.top, taker.top) - greatest(giver.bottom, taker.bottom))::BIGINT AS units
FROM stacked giver
JOIN stacked taker USING (product_code)
WHERE giver.surplus > 0 AND taker.surplus < 0 AND units > 0
