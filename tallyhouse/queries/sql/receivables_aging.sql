SELECT
    customer_id, lower(currency) AS currency,
    count() AS open_invoices,
    sum(amount_remaining) AS outstanding,
    sum(if(overdue <= 0, amount_remaining, 0)) AS not_due,
    sum(if(overdue BETWEEN 1 AND 30, amount_remaining, 0)) AS overdue_1_30,
    sum(if(overdue BETWEEN 31 AND 60, amount_remaining, 0)) AS overdue_31_60,
    sum(if(overdue BETWEEN 61 AND 90, amount_remaining, 0)) AS overdue_61_90,
    sum(if(overdue > 90, amount_remaining, 0)) AS overdue_over_90,
    max(overdue)::INT AS max_days_overdue
FROM (
    SELECT *, ifnull(DATE '2025-07-01' - ifnull(due_date, created_at)::DATE, 0) AS overdue
    FROM stg_invoices
    WHERE invoice_status = 'open' AND amount_remaining > 0
)
GROUP BY ALL
