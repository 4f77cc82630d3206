SELECT * EXCLUDE (_replaced_at) FROM inventory_loads WHERE _replaced_at = 'infinity'
