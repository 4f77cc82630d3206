SELECT *, failures = 0 AS passed
FROM (
    SELECT 'stg_pay_customers', 'customer_id', 'unique', count()
        FROM (SELECT customer_id FROM stg_pay_customers GROUP BY 1 HAVING count(customer_id) > 1)
    UNION ALL SELECT 'stg_pay_customers', 'customer_id', 'not_null', count()
        FROM stg_pay_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_pay_customers', 'email', 'not_null', count()
        FROM stg_pay_customers WHERE email IS NULL
    UNION ALL SELECT 'stg_payments', 'payment_id', 'unique', count()
        FROM (SELECT payment_id FROM stg_payments GROUP BY 1 HAVING count(payment_id) > 1)
    UNION ALL SELECT 'stg_payments', 'payment_id', 'not_null', count()
        FROM stg_payments WHERE payment_id IS NULL
    UNION ALL SELECT 'stg_payments', 'customer_id', 'not_null', count()
        FROM stg_payments WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_payments', 'customer_id', 'relationships', count()
        FROM stg_payments c
        ANTI JOIN pay_customers p ON p.id = c.customer_id
        WHERE c.customer_id IS NOT NULL
    UNION ALL SELECT 'stg_payments', 'payment_status', 'accepted_values', count()
        FROM stg_payments
        WHERE payment_status NOT IN ('succeeded', 'pending', 'failed', 'canceled', 'refunded')
    UNION ALL SELECT 'stg_payments', 'amount', 'expression', count()
        FROM stg_payments WHERE amount < 0
    UNION ALL SELECT 'stg_payments', 'amount_refunded', 'expression', count()
        FROM stg_payments WHERE amount_refunded < 0
    UNION ALL SELECT 'stg_invoices', 'invoice_id', 'unique', count()
        FROM (SELECT invoice_id FROM stg_invoices GROUP BY 1 HAVING count(invoice_id) > 1)
    UNION ALL SELECT 'stg_invoices', 'invoice_id', 'not_null', count()
        FROM stg_invoices WHERE invoice_id IS NULL
    UNION ALL SELECT 'stg_invoices', 'customer_id', 'not_null', count()
        FROM stg_invoices WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_invoices', 'customer_id', 'relationships', count()
        FROM stg_invoices c
        ANTI JOIN pay_customers p ON p.id = c.customer_id
        WHERE c.customer_id IS NOT NULL
    UNION ALL SELECT 'stg_invoices', 'invoice_status', 'accepted_values', count()
        FROM stg_invoices
        WHERE invoice_status NOT IN ('draft', 'open', 'paid', 'uncollectible', 'void')
    UNION ALL SELECT 'stg_invoices', 'amount_due', 'expression', count()
        FROM stg_invoices WHERE amount_due < 0
) results(table_name, column_name, check_name, failures)
