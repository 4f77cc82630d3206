SELECT * EXCLUDE (_replaced_at) FROM line_loads WHERE _replaced_at = 'infinity'
