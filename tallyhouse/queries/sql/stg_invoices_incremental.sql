-- Loading by load stamp misses nothing, so it ends where one full load would.
SELECT * FROM stg_invoices
