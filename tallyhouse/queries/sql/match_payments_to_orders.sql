SELECT *, if(order_id IS NULL, NULL, count(*) OVER (PARTITION BY order_id)) AS order_payments
FROM (
    SELECT
        payment_id, p.customer_id, p.amount,
        count(order_id) OVER (PARTITION BY payment_id) AS candidates,
        order_id, o.created_at AS ordered_at, order_status
    FROM stg_payments p
    LEFT JOIN (
        SELECT * FROM stg_orders
        JOIN (SELECT DISTINCT id AS order_id, total_price AS amount FROM shop_orders) USING (order_id)
    ) o
        ON o.customer_id = p.customer_id AND o.amount = p.amount
        AND o.created_at BETWEEN p.created_at - INTERVAL 24 HOUR AND p.created_at
    WHERE invoice_id IS NULL AND p.payment_status IN ('succeeded', 'refunded')
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY o.created_at DESC, order_id DESC) = 1
)
