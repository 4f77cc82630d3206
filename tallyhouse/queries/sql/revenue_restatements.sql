WITH counted AS (
    SELECT
        order_id, date_trunc('month', created_at)::DATE AS month_start, moment::DATE AS closed_on,
        ifnull(total_price, 0) - ifnull(total_discount, 0) AS revenue
    FROM generate_series(DATE '2023-02-01', DATE '2025-07-01', INTERVAL 1 MONTH) closes(moment)
    JOIN order_loads
        ON _loaded_at < moment + INTERVAL 1 DAY AND _replaced_at >= moment + INTERVAL 1 DAY
    WHERE created_at < moment AND order_status <> 'cancelled'
), carried AS (
    SELECT * REPLACE ((closed_on + INTERVAL 1 MONTH)::DATE AS closed_on) FROM counted
)
SELECT
    month_start, closed_on,
    count(*) FILTER (b.revenue IS NULL) AS orders_added,
    count(*) FILTER (a.revenue IS NULL) AS orders_removed,
    count(*) FILTER (a.revenue <> b.revenue) AS orders_repriced,
    count(a.revenue) AS orders_count,
    ifnull(sum(a.revenue), 0) AS net_revenue,
    net_revenue - ifnull(sum(b.revenue), 0) AS revenue_change
FROM counted a
FULL JOIN carried b USING (order_id, month_start, closed_on)
WHERE closed_on <= '2025-07-01'
GROUP BY month_start, closed_on
HAVING orders_added + orders_removed + orders_repriced > 0
