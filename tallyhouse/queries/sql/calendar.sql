SELECT day::DATE AS date_day
FROM range(DATE '2020-01-01', DATE '2027-07-01', INTERVAL 1 DAY) days(day)
