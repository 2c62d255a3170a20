SELECT batch_date, customer_id, raw_flag, is_active FROM typed_customers
