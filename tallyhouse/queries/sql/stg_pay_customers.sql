SELECT * REPLACE (lower(email) AS email) RENAME (
    id AS customer_id, name AS customer_name, created AS created_at,
    _fivetran_synced AS _loaded_at
)
FROM pay_customers
