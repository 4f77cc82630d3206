SELECT * EXCLUDE (_replaced_at) FROM product_loads WHERE _replaced_at = 'infinity'
