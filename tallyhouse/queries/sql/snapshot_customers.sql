-- A sighting opens a version if it is the first, or later than all before it. A first
-- version without a time is never superseded.
SELECT
    customer_id, email, full_name, country_code,
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY customer_id ORDER BY sees_before) AS valid_to,
    md5(customer_id || '-' || ifnull(updated_at::VARCHAR, '<null>')) AS version_id
FROM (
    SELECT *
    FROM snapshot_runs
    JOIN customer_loads ON _loaded_at < sees_before AND _replaced_at >= sees_before
    WINDOW earlier AS (
        PARTITION BY customer_id ORDER BY sees_before
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 0 OR (
        first_value(updated_at) OVER earlier IS NOT NULL
        AND updated_at > max(updated_at) OVER earlier
    )
)
