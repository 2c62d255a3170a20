SELECT batch_date, customer_id, raw_email, email FROM typed_customers
