SELECT
    CASE grouping(category_code, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END
        AS group_level,
    category_code, brand,
    count() AS products,
    count() FILTER (priced) AS priced_products,
    count() FILTER (priced AND list_price < unit_cost) AS loss_products,
    avg(list_price - unit_cost) FILTER (priced) AS avg_gross_margin,
    avg(100 * (list_price - unit_cost) / nullif(list_price, 0)) AS avg_margin_pct
FROM (SELECT *, unit_cost IS NOT NULL AND list_price <> 0 AS priced FROM stg_erp_products)
GROUP BY ROLLUP (category_code, brand)
