SELECT batch_date, customer_id, email, full_name, signup_date, country_code, is_active
FROM ranked_customers WHERE passes AND place = 1
