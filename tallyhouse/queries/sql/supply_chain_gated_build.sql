WITH counts(table_name, ancestors, row_count, failing_rows) AS (
    SELECT 'stg_suppliers', [], count(), count() FILTER (supplier_id IS NULL OR repeats > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY supplier_id) AS repeats FROM stg_suppliers)
    UNION ALL
    SELECT 'stg_erp_products', [], count(), count() FILTER (unit_cost <= 0 OR list_price <= 0)
    FROM stg_erp_products
    UNION ALL
    SELECT
        'stg_products', [], count(),
        count() FILTER (product_status NOT IN ('active', 'archived', 'draft'))
    FROM stg_products
    UNION ALL
    SELECT
        'stg_inventory', [], count(),
        count() FILTER (quantity_on_hand < 0 OR quantity_available < 0)
    FROM stg_inventory
    UNION ALL
    SELECT
        'dim_products', ['stg_erp_products', 'stg_products'], count(),
        count() FILTER (repeats > 1 OR gross_margin < 0)
    FROM (SELECT *, count(*) OVER (PARTITION BY product_code) AS repeats FROM dim_products)
    UNION ALL
    SELECT
        'fct_inventory_snapshots',
        ['stg_erp_products', 'stg_products', 'stg_inventory', 'dim_products'], count(),
        count() FILTER (product_key IS NULL OR inventory_value < 0)
    FROM fct_inventory_snapshots
)
SELECT
    table_name,
    if(skipped, 'skipped', if(failing_rows > 0, 'failed', 'passed')) AS status,
    if(skipped, NULL, row_count) AS row_count,
    if(skipped, NULL, failing_rows) AS failing_rows
FROM (
    SELECT c.*, EXISTS (
        SELECT 1 FROM counts a WHERE a.failing_rows > 0 AND list_contains(c.ancestors, a.table_name)
    ) AS skipped
    FROM counts c
)
