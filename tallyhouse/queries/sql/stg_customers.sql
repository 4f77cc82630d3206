SELECT * EXCLUDE (_replaced_at) FROM customer_loads WHERE _replaced_at = 'infinity'
