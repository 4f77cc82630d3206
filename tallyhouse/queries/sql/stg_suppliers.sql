SELECT * RENAME (created_date AS created_at, _batch_loaded_at AS _loaded_at) FROM erp_suppliers
