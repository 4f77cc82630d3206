SELECT
    product_code, valid_from, lead(valid_from) OVER in_time AS valid_to, list_price, unit_cost,
    list_price - lag(list_price) OVER in_time AS price_change,
    unit_cost - lag(unit_cost) OVER in_time AS cost_change,
    100 * price_change / nullif(lag(list_price) OVER in_time, 0) AS price_change_pct
FROM (
    SELECT *
    FROM product_versions
    WINDOW versions AS (PARTITION BY product_code ORDER BY valid_from)
    QUALIFY row_number() OVER versions = 1
        OR list_price IS DISTINCT FROM lag(list_price) OVER versions
        OR unit_cost IS DISTINCT FROM lag(unit_cost) OVER versions
)
WINDOW in_time AS (PARTITION BY product_code ORDER BY valid_from)
