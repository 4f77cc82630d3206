SELECT s.*, r.sees_before
FROM daily_runs r
JOIN inventory_loads s
    ON s._loaded_at < r.sees_before AND s._replaced_at >= r.sees_before
    AND s.snapshot_date >= r.reloads_from
