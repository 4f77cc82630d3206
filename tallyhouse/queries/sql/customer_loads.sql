-- Each distinct delivery of a shop customer, and when the next one replaced it.
SELECT
    id AS customer_id, lower(email) AS email, first_name, last_name,
    trim(first_name || ' ' || last_name, ' ') AS full_name,
    * EXCLUDE (id, email, first_name, last_name)
      REPLACE (total_spent * 0.01 AS total_spent)
      RENAME (tags AS customer_tags, _fivetran_synced AS _loaded_at),
    lead(_fivetran_synced, 1, 'infinity') OVER arrival AS _replaced_at
FROM (SELECT DISTINCT * FROM shop_customers)
WINDOW arrival AS (PARTITION BY id ORDER BY _fivetran_synced)
