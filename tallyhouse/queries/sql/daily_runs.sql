-- The first run stores every date, and later ones the trailing days.
SELECT
    day + INTERVAL 1 DAY AS sees_before,
    if(day = '2025-06-28', '-infinity', day::DATE - 3) AS reloads_from
FROM generate_series(DATE '2025-06-28', DATE '2025-07-01', INTERVAL 1 DAY) days(day)
