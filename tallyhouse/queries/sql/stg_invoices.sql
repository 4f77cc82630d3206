SELECT * EXCLUDE (_replaced_at) FROM invoice_loads WHERE _replaced_at = 'infinity'
