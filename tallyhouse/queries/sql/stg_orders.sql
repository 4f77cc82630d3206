SELECT * EXCLUDE (_replaced_at) FROM order_loads WHERE _replaced_at = 'infinity'
