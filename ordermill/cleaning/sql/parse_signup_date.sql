SELECT batch_date, customer_id, raw_date, signup_date FROM typed_customers
