SELECT o.*, full_name, email FROM stored_orders o JOIN stored_customers USING (customer_id)
