SELECT
    customer_id, email, full_name, country_code,
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
FROM (
    SELECT DISTINCT ON (customer_id, updated_at) *
    FROM customer_loads
    WHERE updated_at IS NOT NULL
    ORDER BY _loaded_at
)
