SELECT
    *,
    sum(net_revenue) OVER (ORDER BY date_day ROWS 6 PRECEDING) AS revenue_7d,
    sum(net_revenue) OVER (ORDER BY date_day ROWS 27 PRECEDING) AS revenue_28d,
    sum(net_revenue) OVER (PARTITION BY last_day(date_day) ORDER BY date_day) AS month_to_date,
    lag(net_revenue, 364) OVER (ORDER BY date_day) AS prior_year_revenue
FROM (
    SELECT date_day, count(order_id) AS orders_count, ifnull(sum(net), 0) AS net_revenue
    FROM calendar
    LEFT JOIN sales ON order_date = date_day
    WHERE date_day <= '2025-07-01'
    GROUP BY date_day
)
