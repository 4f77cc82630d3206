SELECT DISTINCT ON (product_code, updated_at)
    product_code, updated_at AS valid_from, list_price, unit_cost
FROM product_loads
WHERE updated_at IS NOT NULL
ORDER BY _loaded_at
