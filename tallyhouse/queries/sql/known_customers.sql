-- Each customer id of either system, and when it first arrived.
SELECT id AS customer_id, md5(id::VARCHAR) AS customer_key, min(_fivetran_synced) AS known_since
FROM (
    SELECT id, _fivetran_synced FROM shop_customers
    UNION ALL
    SELECT id, _fivetran_synced FROM pay_customers
)
GROUP BY id
