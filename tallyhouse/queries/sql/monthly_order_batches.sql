-- The orders that each run takes. The stored mark is the latest update that earlier runs saw.
SELECT o.*, r.sees_before
FROM monthly_runs r
JOIN order_loads o ON o._loaded_at < r.sees_before AND o._replaced_at >= r.sees_before
WINDOW earlier_runs AS (ORDER BY r.sees_before GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier_runs = 0 OR o.updated_at > max(o.updated_at) OVER earlier_runs
