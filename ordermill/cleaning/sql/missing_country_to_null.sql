SELECT batch_date, customer_id, raw_country, country_code FROM typed_customers
