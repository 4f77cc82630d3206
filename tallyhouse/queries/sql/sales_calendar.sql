SELECT
    date_day,
    year(date_day)::INT AS year, quarter(date_day)::INT AS quarter, month(date_day)::INT AS month,
    strftime(date_day, '%V')::INT AS week_of_year,
    strftime(date_day, '%w')::INT AS day_of_week,
    strftime(date_day, '%d')::INT AS day_of_month,
    strftime(date_day, '%j')::INT AS day_of_year,
    monthname(date_day) AS month_name, dayname(date_day) AS day_name,
    isodow(date_day) >= 6 AS is_weekend,
    time_bucket(INTERVAL 1 MONTH, date_day) AS first_day_of_month,
    last_day(date_day) AS last_day_of_month,
    time_bucket(INTERVAL 3 MONTH, date_day) AS first_day_of_quarter,
    time_bucket(INTERVAL 1 YEAR, date_day) AS first_day_of_year,
    format('{}0{}', year(date_day), quarter(date_day))::INT AS year_quarter,
    strftime(date_day, '%Y%m')::INT AS year_month,
    count(order_id) AS orders_count,
    ifnull(sum(net), 0) AS net_revenue
FROM calendar
LEFT JOIN sales ON order_date = date_day
GROUP BY date_day
