SELECT * FROM raw_customers WHERE email IN (SELECT raw_email FROM typed_customers WHERE passes)
