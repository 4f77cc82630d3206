WITH versions(table_name, id, group_name, price, cost, valid_from, valid_to) AS (
    SELECT 'scd_products', product_code, category_code, list_price, unit_cost, valid_from, valid_to
    FROM snapshot_products
    UNION ALL
    SELECT 'scd_customers', customer_id::VARCHAR, country_code, NULL, NULL, valid_from, valid_to
    FROM snapshot_customers
), states AS (
    SELECT versions.*, moment::DATE AS as_of
    FROM generate_series(DATE '2024-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) starts(moment)
    JOIN versions ON valid_from <= moment AND moment < ifnull(valid_to, 'infinity')
)
SELECT
    s.table_name, s.as_of, s.group_name, count(*) AS members,
    count(*) FILTER (b.id IS NULL OR b.group_name IS DISTINCT FROM s.group_name) AS entered,
    sum(s.price) FILTER (s.price > 0 AND b.price > 0)
        / sum(b.price) FILTER (s.price > 0 AND b.price > 0) AS price_ratio,
    sum(s.cost) FILTER (s.cost > 0 AND b.cost > 0)
        / sum(b.cost) FILTER (s.cost > 0 AND b.cost > 0) AS cost_ratio
FROM states s
LEFT JOIN states b
    ON b.table_name = s.table_name AND b.id = s.id AND b.as_of = s.as_of - INTERVAL 1 MONTH
WHERE s.as_of >= '2024-02-01'
GROUP BY ALL
