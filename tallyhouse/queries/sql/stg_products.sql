SELECT * RENAME (
    id AS product_id, title AS product_title, handle AS product_handle,
    status AS product_status, tags AS product_tags, _fivetran_synced AS _loaded_at
)
FROM shop_products
