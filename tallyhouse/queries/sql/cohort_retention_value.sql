WITH orders AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month FROM customer_sales
), cohorts AS (
    SELECT
        cohort_month,
        count(DISTINCT customer_id) AS cohort_size,
        date_diff('month', cohort_month, (SELECT max(month_start) FROM orders)) AS age
    FROM orders
    GROUP BY cohort_month
)
SELECT
    *,
    active_customers / cohort_size AS retention,
    sum(net_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
        AS value_per_customer
FROM (
    SELECT
        c.cohort_month, c.months_since, c.cohort_size,
        count(DISTINCT o.customer_id) AS active_customers,
        ifnull(sum(o.net), 0) AS net_revenue
    FROM (SELECT *, unnest(range(age + 1))::INT AS months_since FROM cohorts) c
    LEFT JOIN orders o
        ON o.cohort_month = c.cohort_month
        AND date_diff('month', o.cohort_month, o.month_start) = c.months_since
    GROUP BY ALL
)
