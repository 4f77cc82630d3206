-- The dated sales of known shop customers.
SELECT * FROM sales SEMI JOIN stg_customers USING (customer_id) WHERE created_at IS NOT NULL
