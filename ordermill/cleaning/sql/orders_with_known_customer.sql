SELECT * FROM raw_orders SEMI JOIN clean_customers USING (batch_date, customer_id)
