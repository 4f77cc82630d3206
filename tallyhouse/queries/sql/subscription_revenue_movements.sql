WITH billing AS (
    SELECT
        subscription_id, lower(currency) AS currency, date_trunc('month', period_start) AS month,
        sum(amount_due) AS amount
    FROM stg_invoices
    WHERE subscription_id IS NOT NULL AND period_start IS NOT NULL AND amount_due > 0
        AND invoice_status IN ('open', 'paid', 'uncollectible')
    GROUP BY ALL
), months AS (
    SELECT
        subscription_id, currency,
        unnest(generate_series(min(month), (SELECT max(month) FROM billing), INTERVAL 1 MONTH))
            AS month
    FROM billing
    GROUP BY subscription_id, currency
), compared AS (
    SELECT
        m.*,
        ifnull(b.amount, 0) AS amount,
        lag(ifnull(b.amount, 0)) OVER (PARTITION BY m.subscription_id, m.currency ORDER BY m.month)
            AS before
    FROM months m
    LEFT JOIN billing b
        ON b.subscription_id = m.subscription_id AND b.month = m.month
        AND b.currency IS NOT DISTINCT FROM m.currency
)
SELECT
    month::DATE AS month_start, currency,
    CASE
        WHEN before IS NULL THEN 'new'
        WHEN before = 0 THEN 'resumed'
        WHEN amount = 0 THEN 'lost'
        WHEN amount > before THEN 'expanded'
        WHEN amount < before THEN 'contracted'
        ELSE 'unchanged'
    END AS movement,
    count() AS subscriptions,
    sum(amount) AS billed,
    sum(amount - ifnull(before, 0)) AS billed_change
FROM compared
WHERE amount > 0 OR before > 0
GROUP BY ALL
