SELECT
    * EXCLUDE (has_header, has_null_line),
    header_amount - lines_amount AS difference,
    CASE
        WHEN NOT has_header THEN 'no_order'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN header_amount IS NULL OR has_null_line THEN 'null_amount'
        WHEN difference <> 0 THEN 'mismatch'
    END AS issue
FROM (
    SELECT
        ifnull(o.order_id, i.order_id) AS order_id,
        o.order_id IS NOT NULL AS has_header,
        o.item_count AS header_amount,
        count(i.order_item_id) AS line_count,
        ifnull(sum(i.quantity * i.unit_price), 0) AS lines_amount,
        bool_or(i.quantity IS NULL OR i.unit_price IS NULL) AS has_null_line
    FROM stg_orders o
    FULL JOIN stg_order_items i ON i.order_id = o.order_id
    GROUP BY ALL
)
WHERE order_id IS NOT NULL AND issue IS NOT NULL
