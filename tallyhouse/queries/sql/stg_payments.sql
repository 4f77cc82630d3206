SELECT * EXCLUDE (_replaced_at) FROM payment_loads WHERE _replaced_at = 'infinity'
