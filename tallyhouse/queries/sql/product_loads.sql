-- Each distinct delivery of an ERP product, and when the next one replaced it.
SELECT
    * RENAME (
        unit_price AS list_price, created_date AS created_at, updated_date AS updated_at,
        _batch_loaded_at AS _loaded_at
    ),
    lead(_batch_loaded_at, 1, 'infinity') OVER arrival AS _replaced_at
FROM (SELECT DISTINCT * FROM erp_products)
WINDOW arrival AS (PARTITION BY product_code ORDER BY _batch_loaded_at)
