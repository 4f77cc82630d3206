-- A payment's lookups are those of the first run that saw its current version.
SELECT p.* EXCLUDE (customer_key, invoice_status, sees_before), k.customer_key, i.invoice_status
FROM (
    SELECT f.*, min(r.sees_before) AS sees_before
    FROM fct_payments f
    JOIN monthly_runs r ON f._loaded_at < r.sees_before
    GROUP BY ALL
) p
LEFT JOIN known_customers k ON k.customer_id = p.customer_id AND k.known_since < p.sees_before
LEFT JOIN invoice_loads i
    ON i.invoice_id = p.invoice_id
    AND i._loaded_at < p.sees_before AND i._replaced_at >= p.sees_before
